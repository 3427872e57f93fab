"""Track embeddings: Word2Vec over the grid cells a track passes through.

Each report becomes a token naming its grid cell (``cell`` degrees square).
A vessel's tokens in track order form sentences of at most
``sentence_length`` tokens (consecutive chunks of its track, so no sentence
grows with the track), and ``pyspark.ml.feature.Word2Vec`` learns a vector
per cell from co-occurrence within a window. A vessel's embedding is the
mean vector of all its tokens, aggregated map-side.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cell_tokens(reports: DataFrame, cell: float = 0.05) -> DataFrame:
    """(ship, seq, token) with the grid-cell token of each report."""
    row = F.floor(F.col("lat") / cell).cast("long")
    col = F.floor(F.col("lon") / cell).cast("long")
    return reports.select("ship", "seq", F.concat(F.lit("r"), row, F.lit("c"), col).alias("token"))


def track_embeddings(ordered: DataFrame, cell: float = 0.05, vector_size: int = 16, window: int = 5,
                     sentence_length: int = 1000, seed: int = 42, max_iter: int = 1,
                     sentences_per_task: int = 10_000) -> DataFrame:
    """(ship, embedding) from reports carrying ``seq`` (track order).

    Training is spread over one task for every ``sentences_per_task`` sentences.
    """
    tokens = cell_tokens(ordered, cell)
    sentences = (tokens.groupBy("ship", F.floor((F.col("seq") - 1) / sentence_length).alias("part"))
                 .agg(F.array_sort(F.collect_list(F.struct("seq", "token"))).alias("_t"))
                 .select(F.col("_t.token").alias("tokens")))
    tasks = -(-sentences.count() // sentences_per_task) or 1
    model = Word2Vec(numPartitions=tasks, vectorSize=vector_size, windowSize=window, minCount=1,
                     seed=seed, maxIter=max_iter, inputCol="tokens", outputCol="v").fit(sentences)
    vectors = model.getVectors().select(F.col("word").alias("token"), F.col("vector"))
    per_ship = tokens.join(vectors, "token", "inner").groupBy("ship").agg(
        Summarizer.mean(F.col("vector")).alias("mean"))
    return per_ship.select("ship", vector_to_array("mean").alias("embedding"))
