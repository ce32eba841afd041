"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read once on the driver and sent to tasks, so it need not exist on the executors.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
