"""Tests that each corpus pipeline stage removes only the content it targets."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm.staging import staging
from tests.llm.corpora import generate_text, with_clashing_columns

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PASSAGE = generate_text(9, 60)
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(2, 200),
    3: f"{generate_text(3, 100)}({PASSAGE})",
    4: f"[{PASSAGE}]{generate_text(4, 100)}",
    None: generate_text(5, 50),
    10: None,
    11: "12 34 !",
    20: generate_text(1, 200).replace(" ", "", 3),
    30: generate_text(2, 200) + " more",
}


def write_source(source_dir: Path, texts) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en" if doc_id else None}
        for doc_id, text in texts
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), source_dir / "documents.parquet")
    return str(source_dir)


def test_each_stage_transforms_previous_stage_output(session, tmp_path):
    source_dir = write_source(tmp_path, [*TEXTS.items(), (1, TEXTS[1])])
    docs_df = with_clashing_columns(
        session.read.parquet(f"{source_dir}/documents.parquet")
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(TEXTS)
    dropped_ids_by_stage = {}
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        stage(session, docs_df, source_dir).write.parquet(str(tmp_path / name))
        docs_df = session.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        dropped_ids_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.collect()
        }
        remaining_ids -= dropped_ids_by_stage[name]

    assert list(dropped_ids_by_stage.values()) == [{10, 11}, {20}, {30}, set()]
    deduplicated_texts = {
        3: f"{generate_text(3, 100)}()",
        4: f"[]{generate_text(4, 100)}",
    }
    rows = docs_df.collect()
    assert (
        all(row.text == (TEXTS | deduplicated_texts)[row.doc_id] for row in rows)
        and len(rows) == 5
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    assert {
        row.doc_id for row in packing_stage(session, docs_df, source_dir).collect()
    } == remaining_ids


@pytest.mark.parametrize(
    "texts", [[(1, "one two"), (2, "onetwo")], []], ids=["copies", "empty"]
)
def test_result_is_readable_after_staging_cleanup(session, tmp_path, texts):
    packed_df = corpus_pipeline.run(session, write_source(tmp_path, texts))
    assert packed_df.select("doc_id", "length").collect() == [(1, 3)][: len(texts)]


def test_staging_tables_are_cleaned_up_on_failure(session):
    with pytest.raises(RuntimeError), staging(session) as stage_table:
        staged_file = Path(
            stage_table(session.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists() and staged_file.is_relative_to(
            session.conf.get("spark.checkpoint.dir")
        )
        raise RuntimeError("planned failure")
    assert not staged_file.exists()
