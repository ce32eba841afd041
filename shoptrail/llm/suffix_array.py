"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

# Three symbols or ranks below this bound fit in one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 2


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the lexicographically sorted suffixes.

    Symbols must be positive integers. Neither their values nor their count may exceed ``MAX_SYMBOLS``.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    if max(size, symbols.max()) > MAX_SYMBOLS:
        raise ValueError(f"at most {MAX_SYMBOLS} symbols can be sorted at once")
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_remaining(text, _sort_sample(text, size), size)


def _sort_sample(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by ranking their leading triples."""
    # The mod-1 group must end in padding so that comparisons never cross into the mod-2 group.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _sort_key(text[sample], text[1:][sample], text[2:][sample])
    order = np.argsort(triples)
    triples = triples[order]
    is_new_triple = np.append(True, triples[1:] != triples[:-1])
    if not is_new_triple.all():
        triple_ranks = np.empty_like(order)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = build_suffix_array(triple_ranks)
    # Drop the empty suffix if it was sampled; it always sorts first.
    return sample[order[1:] if size % 3 == 1 else order]


def _merge_remaining(text: np.ndarray, sample: np.ndarray, size: int) -> np.ndarray:
    """Merge the suffixes at multiples of 3 into the sorted sample.

    Advancing a remaining suffix and a sampled suffix by one or two symbols puts both at sampled
    positions, whose known ranks break the tie.
    """
    ranks = np.zeros(len(text), np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    def build_pair_key(starts: np.ndarray) -> np.ndarray:
        return _sort_key(text[starts], ranks[1:][starts])

    def build_triple_key(starts: np.ndarray) -> np.ndarray:
        return _sort_key(text[starts], text[1:][starts], ranks[2:][starts])

    remaining = 3 * np.argsort(build_pair_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(remaining))
        + np.searchsorted(build_pair_key(sample[is_mod1]), build_pair_key(remaining))
        + np.searchsorted(
            build_triple_key(sample[~is_mod1]), build_triple_key(remaining)
        )
    )
    merged = np.full(size, -1)
    merged[merge_positions] = remaining
    merged[merged < 0] = sample
    return merged


def _sort_key(key: np.ndarray, *components: np.ndarray) -> np.ndarray:
    for component in components:
        key = key << 21 | component
    return key
