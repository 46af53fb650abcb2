"""Small synthetic corpora and reference implementations of the operators."""

import random
from collections import Counter
from itertools import combinations

from tablewarden.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É é\u00a0é\u2003😀 \x00 \x1c\x85",
    "a b c d",
    "A  b\tc\nd ",
    "a " * 3000,
    "x" * 5000,
    "ab" * 900,
]


def documents(spark, texts, num_partitions=3):
    """Build a DataFrame of shuffled documents, with extra columns that collide with the operators' own column names."""
    docs = list(texts.items()) if isinstance(texts, dict) else list(texts)
    random.Random(0).shuffle(docs)
    rows = [(doc_id, text, -1, "clash", "clash", "clash", 0.5) for doc_id, text in docs]
    ddl = "doc_id long, text string, start long, removed_spans string, region string, row string, `a.b` double"
    return create_literal_df(spark, rows, ddl).repartition(num_partitions)


def random_words(rng, count, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2) + (len(words) < 3)
        )
    return words


def make_near_duplicate_corpus(seed, families=25):
    """Generate a corpus for deduplication tests.

    Includes exact duplicates, near-duplicates on both sides of any similarity threshold, chains of
    cumulative edits, shared boilerplate and edge-case texts.
    """
    rng = random.Random(seed)
    boilerplate, texts = random_words(rng, 70), []
    for family in range(families):
        words = random_words(rng, rng.choice([6, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 3, 12])):
            variant = apply_random_edits(
                rng, words, rng.randrange(1 + len(words) // 25)
            )
            texts.append(variant + boilerplate * (family % 3 == 0))
            words = variant if family % 2 else words
    large_cluster_base = random_words(rng, 100)
    texts += [large_cluster_base] * 30 + [
        apply_random_edits(rng, large_cluster_base, rng.randrange(7)) for _ in range(90)
    ]
    texts += [
        random_words(rng, 300, vocabulary=2),
        random_words(rng, 30) * 4,
        random_words(rng, 20_000) + boilerplate,
    ]
    texts = [
        rng.choice([" ", " ", "\n"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def split_words(text):
    return (text or "").encode().split()


def compute_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_components(shingle_sets, threshold_pct=75):
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            labels[left_id] != labels[right_id]
            and overlap
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def kept_words(texts, width):
    seen_ngrams, words_by_doc = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_indices = split_words(text), set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            duplicate_indices.update(
                range(start, start + width) if ngram in seen_ngrams else ()
            )
            seen_ngrams.add(ngram)
        words_by_doc[doc_id] = [
            word for index, word in enumerate(words) if index not in duplicate_indices
        ]
    return words_by_doc


def find_repeated_byte_spans(texts, width):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + width]
        for data in encoded.values()
        for start in range(len(data) - width + 1)
    )
    spans_by_doc = {doc_id: [] for doc_id in encoded}
    for doc_id, data in encoded.items():
        spans = spans_by_doc[doc_id]
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + width))
    return spans_by_doc
