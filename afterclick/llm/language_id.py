"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    substring,
    when,
)

from afterclick.functions.draws import DEFAULT_SEED, MAX_RANDOM_RANGE, random_index
from afterclick.llm.arrays import segment_ids, segment_positions, unpack_binary
from afterclick.llm.byte_network import (
    READ_BYTES,
    WINDOW_BYTES,
    WINDOWS_PER_BATCH,
    ByteConvNet,
    extract_byte_windows,
)
from afterclick.llm.corpus import wrap_with_key, row_key, unwrap_row

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 1_000


class LanguageIdentifier(NamedTuple):
    languages: list[str]
    network: ByteConvNet

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's top language and score, averaging window probabilities weighted by byte length."""
        data, offsets = unpack_binary(texts)
        byte_lengths = (
            np.diff(offsets) if self.languages else np.zeros(len(texts), np.int64)
        )
        windows_per_text = -(-byte_lengths // WINDOW_BYTES)
        text_ids = segment_ids(windows_per_text)
        starts = offsets[text_ids] + segment_positions(windows_per_text) * WINDOW_BYTES
        ends = offsets[text_ids + 1]
        weights = np.minimum(ends - starts, WINDOW_BYTES) / byte_lengths[text_ids]

        scores = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(text_ids), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            probabilities = self.network.probabilities(
                extract_byte_windows(data, starts[batch], ends[batch])
            )
            np.add.at(
                scores[:, 1:], text_ids[batch], probabilities * weights[batch, None]
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, np.minimum(scores.max(axis=1), 1)], ["language", "score"]
        )


def train_identifier(
    labelled_docs: DataFrame,
    max_rows: int = 20_000,
    steps: int = 500,
    filters_per_width: int = 16,
    seed: int = DEFAULT_SEED,
) -> LanguageIdentifier:
    """Train a classifier to predict `lang` from `text`, using one random window from each of up to `max_rows` rows.

    The sample is stratified evenly by language and does not depend on partitioning. Rows with a null language or no
    letters are skipped; if none remain, the identifier labels every text as undetermined. The default network
    suits a handful of languages. Increase `filters_per_width` and `steps` for dozens.
    """
    sample = _sample_windows(labelled_docs, max_rows, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteConvNet(len(languages), filters_per_width, rng)
    if len(languages) > 1:
        data, offsets = unpack_binary(sample["window"])
        network.train(
            extract_byte_windows(data, offsets[:-1], offsets[1:]), labels, steps, rng
        )
    return LanguageIdentifier(languages.tolist(), network)


def _sample_windows(labelled_docs: DataFrame, max_rows: int, seed: int) -> pa.Table:
    labelled_docs = labelled_docs.select(row_key(), "text", col("lang").alias("lang"))
    labelled_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    language_counts = labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is hardly a column of languages"
        )
    rows_by_language = create_map(
        *(lit(value) for row in language_counts for value in row)
    ).cast("map<string, long>")

    sample_rank = (
        random_index(col("key"), MAX_RANDOM_RANGE, seed, "sample")
        / MAX_RANDOM_RANGE
        * rows_by_language[col("lang")]
    )
    start = random_index(
        col("key"),
        greatest(octet_length("text") - WINDOW_BYTES, lit(1)),
        seed,
        "window",
    )
    window = substring(col("text").cast("binary"), start.cast("int"), READ_BYTES)
    sample = labelled_docs.select(
        sample_rank.alias("place"), "lang", window.alias("window")
    )
    sample = sample.filter(col("place") * len(language_counts) <= max_rows).distinct()
    return sample.orderBy(*sample.columns).limit(max_rows).toArrow()


def _predict_language(identifier: LanguageIdentifier, text: Column) -> Column:
    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return identifier.predict(texts)

    # Mark the UDF nondeterministic so that a downstream filter on its result does not run inference twice.
    return predict.asNondeterministic()(when(text.rlike(LETTER_PATTERN), text))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, predicted from the full `text` and no other column.

    The score approximates the fraction of the text in that language. A text that is null or has no letters gets
    `und` with score 0. Ties go to the language that sorts first.
    """
    rows = wrap_with_key(docs).withColumn(
        "found", _predict_language(identifier, col("row.text"))
    )
    return unwrap_row(rows, lang_pred=col("found.language"), score=col("found.score"))


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    least_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in a `wanted` language with a score of at least `least_score`.

    `wanted` defaults to all trained languages. Undetermined documents are always dropped.
    """
    rows = wrap_with_key(docs).withColumn(
        "found", _predict_language(identifier, col("row.text"))
    )
    wanted = sorted(
        set(identifier.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    return unwrap_row(
        rows.filter(
            col("found.language").isin(wanted) & (col("found.score") >= least_score)
        )
    )
