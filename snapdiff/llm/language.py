"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language has several
centroids, fitted with spherical k-means, to cover different kinds of text. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if it scores lower than nearly all labelled texts of
that language. Model size depends only on the number of languages, and prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    floor,
    row_number,
    when,
    xxhash64,
)

from snapdiff.llm.arrays import mark_group_starts, code_points, text_chunks
from snapdiff.llm.documents import select_keyed_texts, text_or_empty
from snapdiff.llm.tables import saved, prepare_small_join_side

UNDETERMINED = "und"
_FEATURE_BITS = 16
NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
# Number of histogram bins for cosine similarity. Binning lets thresholds use all texts without sorting them.
_COSINE_BINS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, plus each centroid's language, vector (a column of `centroids`) and rejection threshold."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    min_cosines: np.ndarray


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram features and their counts. Both are empty for a text with no letters.

    Letters are lowercased, and each run of other characters is treated as a single space.
    """
    lowered = pc.utf8_lower(texts)
    codes = code_points("".join(f" {text} " for text in lowered.to_pylist()))
    alphabet = np.flatnonzero(np.bincount(codes))
    letter_or_zero = np.zeros(alphabet[-1] + 1, np.uint32)
    letter_or_zero[alphabet] = [
        code * chr(code).isalpha() for code in alphabet.tolist()
    ]
    for letters in np.split(
        letter_or_zero[codes], np.cumsum(pc.utf8_length(lowered).to_numpy() + 2)[:-1]
    ):
        letters = letters[mark_group_starts(letters) | (letters > 0)]
        hashes = (letters + 1) * _HASH_MULTIPLIER
        ngram_hashes = [hashes[letters > 0]]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + letters[offset:]
            ) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes)
        features = np.sort(np.concatenate(ngram_hashes) >> 32 - _FEATURE_BITS)
        starts = np.flatnonzero(mark_group_starts(features))
        yield features[starts].astype(np.intp), np.append(starts[1:], len(features))[
            : len(starts)
        ] - starts


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature indices and L2-normalized TF-IDF weights."""
    for features, counts in _count_ngrams(texts):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        yield features, weights / (np.linalg.norm(weights) or 1)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(NUM_FEATURES, np.int64)
    for chunk in text_chunks(batches):
        for features, _ in _count_ngrams(chunk["text"]):
            doc_freqs[features] += 1
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"feature": seen_features, "holders": doc_freqs[seen_features]}
    )


def _compute_idf(labelled_df: DataFrame, n_texts: int) -> np.ndarray:
    partial_counts_df = labelled_df.select("text").mapInArrow(
        _count_document_frequencies, "feature long, holders long"
    )
    counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[counts["feature"].to_numpy()] = counts["holders"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_freqs))).astype(np.float32)


def _fit_centroids(
    idf: np.ndarray, n_centroids: int, sample_pdf: pd.DataFrame
) -> pd.DataFrame:
    """Run spherical k-means on one language's sample, initialized with its first texts in hash order."""
    texts = pa.record_batch(
        {"text": pa.array(sample_pdf.sort_values("draw")["text"], pa.large_string())}
    )
    vectors = [
        vector
        for chunk in text_chunks([texts])
        for vector in _compute_tfidf_vectors(chunk["text"], idf)
        if len(vector[0])
    ]
    labels = list(range(min(n_centroids, len(vectors))))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((NUM_FEATURES, n_centroids), np.float32)
        for (features, weights), cluster in zip(vectors, labels, strict=False):
            sums[features, cluster] += weights
        norms = np.linalg.norm(sums, axis=0)
        centroids = sums[:, norms > 0] / norms[norms > 0]
        prev_labels = labels
        labels = [
            int((weights @ centroids[features]).argmax())
            for features, weights in vectors
        ]
        if labels == prev_labels:
            break
    serialized = pd.Series(
        [centroid.tobytes() for centroid in centroids.T], dtype=object
    )
    return pd.DataFrame({"lang": sample_pdf["lang"].iloc[0], "centroid": serialized})


def _sample_per_language(
    labelled_df: DataFrame, sizes_df: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, downsampling by hash before any shuffle."""
    hashed_df = labelled_df.withColumn(
        "draw", xxhash64("text").bitwiseAND((1 << 53) - 1) / (1 << 53)
    ).join(sizes_df, "lang")
    sampled_df = (
        hashed_df.where(col("draw") < 1.5 * sample_size / col("texts"))
        .select("lang", "draw", "text")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled_df.withColumn("rank", rank).where(col("rank") <= sample_size)


def _predict_batches(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's `text` with the nearest centroid's language, its cosine similarity and a `rejected` flag."""
    for chunk in text_chunks(batches):
        languages = [UNDETERMINED] * len(chunk)
        scores = np.zeros(len(chunk))
        rejected = np.ones(len(chunk), bool)
        for row, (features, weights) in enumerate(
            _compute_tfidf_vectors(chunk["text"], model.idf)
        ):
            if len(features) and model.languages:
                cosines = weights @ model.centroids.take(features, axis=0)
                best = cosines.argmax()
                languages[row], scores[row] = model.languages[best], min(
                    float(cosines[best]), 1.0
                )
                rejected[row] = scores[row] < model.min_cosines[best]
        passthrough_columns = {
            name: chunk[name] for name in chunk.column_names if name != "text"
        }
        yield pa.record_batch(
            passthrough_columns
            | {"nearest_lang": languages, "score": scores, "rejected": rejected}
        )


def _score_texts(texts_df: DataFrame, model: LanguageModel) -> DataFrame:
    schema = f"{texts_df.drop('text').schema.toDDL()}, nearest_lang string, score double, rejected boolean"
    return texts_df.mapInArrow(partial(_predict_batches, model), schema)


def _compute_rejection_thresholds(
    labelled_df: DataFrame, model: LanguageModel, reject_fraction: float
) -> np.ndarray:
    """Return each centroid's threshold: the `reject_fraction` score quantile of its language's correct predictions."""
    correct_df = _score_texts(labelled_df, model).where("nearest_lang = lang")
    binned_score = floor(col("score") * _COSINE_BINS) / _COSINE_BINS
    histogram_df = correct_df.groupBy("lang", binned_score.alias("cosine")).count()
    lang_window = Window.partitionBy("lang")
    cumulative_fraction = F.sum("count").over(lang_window.orderBy("cosine")) / F.sum(
        "count"
    ).over(lang_window)
    accepted_bins_df = histogram_df.withColumn("share", cumulative_fraction).where(
        col("share") > reject_fraction
    )
    thresholds = dict(accepted_bins_df.groupBy("lang").agg(F.min("cosine")).collect())
    return np.array([thresholds.get(lang, 0.0) for lang in model.languages])


def train_language_model(
    docs_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    reject_fraction: float = 0.001,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows where `lang` is null.

    Document frequencies and rejection thresholds are computed from all labelled rows. Centroids are fitted to at
    most `sample_per_language` distinct texts per language, sampled by hash. If no labelled text contains a letter,
    the model has no languages.
    """
    labelled_df = docs_df.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    sizes_df = labelled_df.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    sizes_df = prepare_small_join_side(saved(sizes_df, "language-sizes"))
    idf = _compute_idf(labelled_df, sizes_df.agg(F.sum("rows")).first()[0] or 0)

    def fit_language_centroids(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_centroids(idf, centroids_per_language, sample_pdf)

    sample_df = _sample_per_language(labelled_df, sizes_df, sample_per_language)
    centroid_rows = sorted(
        sample_df.groupBy("lang")
        .applyInPandas(fit_language_centroids, "lang string, centroid binary")
        .collect()
    )
    centroids = (
        np.frombuffer(b"".join(row.centroid for row in centroid_rows), np.float32)
        .reshape(-1, NUM_FEATURES)
        .T.copy()
    )
    model = LanguageModel(
        idf,
        [row.lang for row in centroid_rows],
        centroids,
        np.zeros(len(centroid_rows)),
    )
    return replace(
        model,
        min_cosines=_compute_rejection_thresholds(labelled_df, model, reject_fraction),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `nearest_lang`, `score` (cosine similarity, 0 to 1), `rejected` and `lang` for each row.

    Each text is classified as a whole. `lang` is `und` for rejected texts. A text that is null or has no letters is
    rejected with score 0 and `und` as its nearest language, as is every text if the model has no languages. Ties go
    to the language that sorts first. There is one output row per input row, so empty input produces empty output.
    """
    scored_df = _score_texts(
        select_keyed_texts(docs_df).select("doc_id", "text"), model
    )
    return scored_df.withColumn(
        "lang", when(col("rejected"), UNDETERMINED).otherwise(col("nearest_lang"))
    )
