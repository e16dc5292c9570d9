"""Word embeddings from co-occurrence statistics (Levy and Goldberg 2014).

Co-occurrence counts are converted to positive pointwise mutual information (PPMI) and reduced to
dense vectors by truncated SVD. Unlike Spark's Word2Vec, no step holds the vocabulary on one
machine.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    log,
    sequence,
    xxhash64,
)

from lodesift.functions.numeric import score_desc
from lodesift.functions.text import extract_words
from lodesift.functions.vectors import dot, times_matrix, unit_vector
from lodesift.models.inverted_file import CoarseQuantizer
from lodesift.operators.svd import truncated_svd
from lodesift.scale.joins import (
    symmetrize_pairs,
    join_pair_details,
    tiled_join,
    add_column_suffix,
)
from lodesift.scale.ranking import top_n_per_group
from lodesift.scale.scratch import materialize, materialize_with

CELLS_PER_WORD = 2

# A loose tolerance is enough: cosine similarity depends on the subspace spanned by the singular
# vectors, which converges long before the individual vectors do.
_SVD_TOLERANCE = 0.2


def _count_cooccurrences(lines: DataFrame, window: int) -> DataFrame:
    """Count (``n``) pairs ``word_a`` <= ``word_b`` at most ``window`` words apart in a line."""
    shifted_words = "slice(words, distance + 1, size(words))"
    return (
        lines.select(extract_words("line_text").alias("words"))
        .withColumn("distance", explode(sequence(lit(1), lit(window))))
        .select(
            inline(arrays_zip("words", expr(shifted_words))).alias("first", "second")
        )
        .dropna()
        .selectExpr(
            "least(first, second) AS word_a", "greatest(first, second) AS word_b"
        )
        .groupBy("word_a", "word_b")
        .agg(count("*").alias("n"))
    )


def fit_word_vectors(
    lines: DataFrame, size: int = 24, window: int = 2, min_contexts: int = 20
) -> DataFrame:
    """Fit a unit ``vector`` for each ``word`` with at least ``min_contexts`` co-occurrences."""
    pairs = materialize(_count_cooccurrences(lines, window))
    contexts = symmetrize_pairs(pairs, "word", ("word", "other")).groupBy("word")
    frequent_words = contexts.agg(F.sum("n").alias("total")).filter(
        col("total") >= min_contexts
    )
    words_with_ids = frequent_words.withColumn("no", xxhash64("word"))
    vocabulary, totals = materialize_with(words_with_ids, all=F.sum("total"))
    pmi = log(col("n") / col("total_a") * lit(totals["all"]) / col("total_b"))
    ppmi = (
        join_pair_details(pairs.filter("word_a != word_b"), vocabulary, "word")
        .select("no_a", "no_b", pmi.alias("value"))
        .filter("value > 0")
    )
    svd = truncated_svd(symmetrize_pairs(ppmi, "no", ("i", "j")), size, _SVD_TOLERANCE)
    scaled_vector = times_matrix("vector", np.diag(np.sqrt(svd.values))).alias("vector")
    embeddings = vocabulary.join(
        svd.columns.select(col("j").alias("no"), scaled_vector), "no"
    )
    return materialize(
        embeddings.select("word", unit_vector("vector").alias("vector"))
    ).dropna()


def find_candidate_neighbors(
    vectors: DataFrame, queries: DataFrame, n_probes: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the ``cosine`` of each query ``word_a`` and each ``word_b`` in its ``n_probes`` cells.

    Every word is indexed in ``CELLS_PER_WORD`` cells.
    """
    vectors = vectors.select("word", "vector")
    quantizer = CoarseQuantizer.fit(vectors, seed)
    index = materialize(quantizer.assign(vectors, CELLS_PER_WORD))
    query_vectors = vectors.join(queries.select("word"), "word", "semi")
    probes = materialize(
        quantizer.assign(query_vectors, n_probes or quantizer.usual_probes)
    )
    sides = add_column_suffix(probes, "_a", ["cell"]), add_column_suffix(
        index, "_b", ["cell"]
    )
    pairs = tiled_join(*sides, ["cell"]).filter("word_a != word_b")
    return pairs.select(
        "word_a", "word_b", dot("vector_a", "vector_b").alias("cosine")
    ).distinct()


def find_nearest_words(
    vectors: DataFrame, queries: DataFrame, limit: int = 5, n_probes: int | None = None
) -> DataFrame:
    """Rank the nearest ``neighbor`` words by exact ``cosine`` for each query ``word`` with a vector.

    Only candidates from :func:`find_candidate_neighbors` are scored. More probes improve recall.
    """
    candidates = find_candidate_neighbors(vectors, queries, n_probes)
    nearest = top_n_per_group(
        candidates, ["word_a"], [score_desc("cosine"), "word_b"], limit
    )
    return nearest.selectExpr("word_a AS word", "rank", "word_b AS neighbor", "cosine")
