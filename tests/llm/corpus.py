"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession

from tests.builders import make_df

SCHEMA = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic edge cases: texts without words, unusual whitespace, multibyte characters and special-token strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break and em   space\u0085 \x1c \x00 ends  ",
    "ΣΊΣΥΦΟΣ İstanbul STRASSE ǅ é ́ ﬁn",
    "😀👩‍👩‍👧 漢字かな交じり文。句読点、あり １２３ ½",
    "It's they'LL we'd o'clock ''s 12345 a1b2 ...!!! #*$%&|<>",
    "a<|endoftext|>b <|startoftext|>  <|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "line\r\nline\r\n\n\nline\nline\n  \n  \n",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ========================================= hahahahaha",
]


def generate_text(seed, n_words: int) -> str:
    """Generate deterministic random words. Different seeds are unlikely to share any."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 11)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = generate_text(f"{seed} {index}", 1)
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0 and sources assigned round-robin."""
    return make_df(
        spark,
        [
            (doc_id, text, sources[doc_id % len(sources)])
            for doc_id, text in enumerate(texts)
        ],
        SCHEMA,
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_components(
    texts: Sequence[str | None], threshold_pct: int
) -> list[int]:
    """Label each text with the smallest index in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= threshold_pct * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def brute_force_remove_repeats(
    texts: Sequence[str | None], window: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove byte windows that occur more than once, and return each text's remaining bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                remaining_bytes,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results
