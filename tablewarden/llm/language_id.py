"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.ppm import MAX_ORDER, ContextTree, byte_ngrams
from tablewarden.llm.runtime import Batches, arrow_column, map_batches, text_slices
from tablewarden.llm.texts import Texts, to_utf8_bytes
from tablewarden.sources.literals import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
SCORING_BATCH_BYTES = 1 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one PPM context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        *,
        order: int = 4,
        sample_bytes: int = 16 << 20,
        max_grams: int = 1_000_000,
    ) -> "LanguageModel":
        """Fit the model by counting byte n-grams of ``text`` per ``lang``, skipping rows that lack either.

        A language with more than ``sample_bytes`` of text is downsampled to about that size by sampling
        whole texts by hash. The model keeps the ``max_grams`` n-grams that are most frequent within their
        language, which bounds the data collected and broadcast. Duplicate rows count each time and other
        columns are ignored. Without any labelled text, the model has no languages.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        texts = labelled_docs.select(
            F.col("lang").cast("string"), to_utf8_bytes().alias("text")
        )
        texts = texts.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
        sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
        lang_stats = (
            texts.groupBy("lang")
            .agg(F.sum(F.octet_length("text")), F.min(sample_key))
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_stats) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        sampling_plan = [
            (lang, max(sample_bytes / size, min_key), min(size, sample_bytes))
            for lang, size, min_key in lang_stats
        ]
        sampling_plan = F.broadcast(
            create_literal_df(
                labelled_docs.sparkSession,
                sampling_plan,
                "lang string, share double, size long",
            )
        )

        sample = (
            texts.join(sampling_plan, "lang")
            .where(sample_key <= F.col("share"))
            .select("lang", "text")
        )
        ngram_counts = map_batches(
            sample,
            partial(_count_grams, order=order),
            "lang string, gram long, count long",
        )
        ngram_counts = (
            ngram_counts.groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .join(sampling_plan, "lang")
        )
        top_ngrams = ngram_counts.orderBy(
            F.desc(F.col("count") / F.col("size")), "lang", "gram"
        ).limit(max_grams)
        ngrams = top_ngrams.select("lang", "gram", "count").toArrow()
        trees = {}
        for lang in sorted(ngrams["lang"].unique().to_pylist()):
            lang_ngrams = ngrams.filter(pc.field("lang") == lang)
            trees[lang] = ContextTree.from_counts(
                lang_ngrams["gram"].to_numpy(), lang_ngrams["count"].to_numpy(), order
            )
        return cls(order, trees)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to ``docs``, computed from the full ``text`` only.

        ``score`` is the predicted language's posterior probability under a uniform prior; ties go to the
        first language by name. Null text, text without letters, and any text scored by a model with no
        languages get ``und`` with score 0. Rows are scored independently. Existing output columns are
        overwritten and all others are preserved. Empty input yields empty output. No shuffle is required.
        """
        spark = docs.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        scorable_text = F.when(
            F.col("text").rlike(r"\p{L}"), to_utf8_bytes()
        ).otherwise(F.lit(b""))
        prediction = arrow_column(
            spark,
            lambda texts: broadcast_model.value._judge(texts),
            _PREDICTION_SCHEMA,
            scorable_text,
            size=SCORING_BATCH_BYTES,
        )
        fields = {
            name: F.col("lang_pred")[name]
            for name in ("lang_pred", "score", "bits_per_byte")
        }
        return docs.withColumn("lang_pred", prediction).withColumns(fields)

    def keep_identified(
        self, docs: DataFrame, *, min_score: float = 0.5, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Filter ``docs`` to rows whose text is in one of the model's languages, leaving those rows unchanged.

        Drops ``und``, texts for which no language reaches ``min_score``, and texts that even the best model
        needs more than ``max_bits_per_byte`` to encode. The default limit equals the uncompressed size.
        """
        predictions = self.identify(docs.select(F.struct("*").alias("row"), "text"))
        is_identified = (F.col("score") >= min_score) & (
            F.col("bits_per_byte") <= max_bits_per_byte
        )
        return predictions.where(is_identified).select("row.*")

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return code lengths in bits (language x non-empty text). Each distinct n-gram is scored once per tree."""
        ngrams = pa.array(byte_ngrams(texts, self.order)).dictionary_encode()
        distinct_ngrams = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(distinct_ngrams)
        bits = np.empty(len(distinct_ngrams))
        totals = []
        for tree in self.trees.values():
            bits[sort_order] = tree.code_lengths(distinct_ngrams[sort_order])
            totals.append(
                np.add.reduceat(
                    bits.take(indices), texts.bounds[:-1][texts.lengths > 0]
                )
            )
        return np.array(totals)

    def _judge(self, column: pa.Array) -> pa.Array:
        texts = Texts(column)
        is_scorable = (texts.lengths > 0) & bool(self.trees)
        lang_indices = np.full(len(texts), len(self.trees))
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if is_scorable.any():
            bits = self.code_lengths(texts)
            lang_indices[is_scorable] = bits.argmin(axis=0)
            scores[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte[is_scorable] = bits.min(axis=0) / texts.lengths[is_scorable]
        fields = [
            pa.array([*self.trees, UNDETERMINED]).take(lang_indices),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def _count_grams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in text_slices(
                [batch.filter(pc.equal(batch["lang"], lang))], SCORING_BATCH_BYTES
            ):
                ngrams, counts = np.unique(
                    byte_ngrams(Texts(chunk["text"]), order), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
