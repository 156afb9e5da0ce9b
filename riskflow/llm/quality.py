"""Quality classification of documents by co-training.

Two classifiers look at different sides of a document: one at the words of its text, one at its metadata
(source, language, length, layout and repetition figures). Each labels documents that have no label, and what it is sure of
becomes training data for the other. After the last round the two scores are calibrated together on labelled
documents that neither has seen, and the result scores every document.

The classifiers are fitted on all labelled documents up to ``LABELLED_DOCUMENTS``, and label a pool of others, drawn
separately, or all others; all documents are scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.stages import store
from riskflow.sources.tables import read_table

#: Labelled documents that the classifiers are fitted on; if there are more, about so many are drawn.
LABELLED_DOCUMENTS = 40_000
#: Documents without label that the classifiers label for each other, drawn likewise unless the caller asks for all.
POOL_DOCUMENTS = 40_000
ROUNDS = 2
#: A classifier passes a document on if its score is this far from undecided.
CONFIDENT = 0.97
#: A little under 2**17 text features: each step of a fit makes many vectors of weights on the driver, and one of 2**17
#: doubles with its header just misses a block of 1 MiB, so that it takes up two.
TEXT_FEATURES, METADATA_FEATURES = 131_000, 1 << 10
#: Words, and runs of punctuation.
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]{2,}"
#: A word that follows itself.
_ECHO = r"(?<![\p{L}\p{N}])([\p{L}\p{N}]++)(?=[^\p{L}\p{N}]+\1(?![\p{L}\p{N}]))"
_BUCKETS = 1 << 40


def _drawn(wanted: int, available: int) -> Column:
    """Whether a document is among about ``wanted`` of ``available``, or all if there are no more."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)) < int(min(1.0, wanted / max(available, 1)) * _BUCKETS)


def with_views(docs: DataFrame) -> DataFrame:
    """``doc_id``, the whole ``row``, and the two views ``words`` and ``metadata`` as feature vectors."""
    text = F.coalesce("text", F.lit(""))
    length = F.char_length(text)

    def part(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.greatest(length, F.lit(1))

    described = docs.select(
        "doc_id", F.struct("*").alias("row"), F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), F.lit(0)).alias("tokens"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.log1p(length.cast("double")).alias("length"),
        part(r"[^\p{L}\p{N}\s]").alias("punctuation"), part(r"\p{Lu}").alias("capitals"), part(r"\p{N}").alias("digits"),
        part(r"\s").alias("spaces"), part(r"\n").alias("lines"), F.regexp_count(text, F.lit(_ECHO)).alias("echoes"))
    # Distinct words grow as a power of all words; the exponent is low where a text repeats itself.
    words, distinct = (F.log1p(F.size(t).cast("double")) for t in (F.col("tokens"), F.array_distinct("tokens")))
    described = described.withColumns({"variety": F.coalesce(distinct / F.nullif(words, F.lit(0.0)), F.lit(1.0)),
                                       "echoes": F.col("echoes") / F.greatest(F.size("tokens"), F.lit(1))})
    columns = ["source", "lang", "length", "punctuation", "capitals", "digits", "spaces", "lines", "echoes", "variety"]
    hashed = FeatureHasher(inputCols=columns, outputCol="metadata", numFeatures=METADATA_FEATURES).transform(described)
    return HashingTF(inputCol="tokens", outputCol="words", numFeatures=TEXT_FEATURES, binary=True).transform(hashed) \
        .select("doc_id", "row", "words", "metadata")


def _fit(rows: DataFrame, features: str, name: str) -> LogisticRegressionModel:
    # The vectors that the fit before left on the driver are garbage, but too large to be freed by the JVM's short collections.
    rows.sparkSession._jvm.System.gc()
    # One insult decides about a page of harmless words: an L1 penalty leaves weight only on words that tell something.
    return LogisticRegression(featuresCol=features, labelCol="good", maxIter=40, regParam=0.001 if name == "text" else 0.002,
                              elasticNetParam=1.0 if name == "text" else 0.0,
                              probabilityCol=f"{name}_probability",
                              rawPredictionCol=f"{name}_raw", predictionCol=f"{name}_prediction").fit(rows)


def _sure(model: LogisticRegressionModel, pool: DataFrame, name: str) -> DataFrame:
    """Documents of ``pool`` that the model is sure of, with its verdict as their label."""
    score = vector_to_array(f"{name}_probability")[1]
    return model.transform(pool.drop("good")).where((score >= CONFIDENT) | (score <= 1 - CONFIDENT)) \
        .select("words", "metadata", F.round(score).alias("good"))


def _both_raw(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    scored = reduce(lambda df, model: model.transform(df), models.values(), rows)
    scored = scored.withColumns({f"{n}_score": vector_to_array(f"{n}_raw")[1] for n in models})
    return VectorAssembler(inputCols=[f"{n}_score" for n in models], outputCol="scores").transform(scored)


def quality_scores(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_DOCUMENTS,
                   pool: int | None = POOL_DOCUMENTS) -> DataFrame:
    """Score every document by classifiers fitted on ``labels`` (``doc_id``, ``quality``, ``toxic``).

    About ``labelled`` documents with a label are fitted on, and about ``pool`` others are labelled by the classifiers
    for each other; ``None`` takes all others. Good documents have quality 1 and are not toxic; a label with a null in either is not used. Returns, per row
    of ``docs``, ``doc_id``, ``score`` (probability of being good), ``text_score`` and ``metadata_score`` (log-odds of
    either view) and ``accepted`` (score of at least 0.5). Null texts, sources and languages count as
    empty. If the labels of these documents do not show both classes, nothing can be told apart: all scores are null and
    every document is accepted.
    """
    return _scored(docs, labels, labelled, pool).select("row.doc_id", "score", "text_score", "metadata_score", "accepted")


def _scored(docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED_DOCUMENTS, most_others: int | None = POOL_DOCUMENTS) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its scores."""
    good = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & F.col("toxic").isNotNull()) \
        .groupBy("doc_id").agg(F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")).alias("good"))
    marked = store(docs.where("doc_id is not null").select("doc_id").distinct().join(good, "doc_id", "left"), "quality-labels")
    n_labelled, n_all = marked.agg(F.count("good"), F.count("*")).first()
    chosen = marked.where(F.when(F.col("good").isNotNull(), _drawn(most_labelled, n_labelled))
                          .otherwise(_drawn(n_all if most_others is None else most_others, n_all - n_labelled)))
    if most_others is not None:  # then this table has a bounded size
        chosen = F.broadcast(chosen)
    sampled = docs.select("doc_id", "text", "source", "lang").join(chosen.select("doc_id"), "doc_id", "left_semi")
    sample = store(with_views(sampled).join(chosen, "doc_id").drop("row"), "quality-sample")
    if most_others is not None:
        sample = sample.coalesce(8)  # Few partitions keep the many short fitting jobs quick.
    # Of every five labelled documents one is kept for calibration.
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    labelled, calibration = sample.where(F.col("good").isNotNull() & ~held_out), sample.where(F.col("good").isNotNull() & held_out)
    if any(df.select("good").distinct().count() < 2 for df in (labelled, calibration)):
        empty = F.lit(None).cast("double")
        return docs.select(F.struct("*").alias("row"), empty.alias("score"), empty.alias("text_score"), empty.alias("metadata_score"),
                           F.lit(True).alias("accepted"))
    known, pool = labelled.select("words", "metadata", "good"), sample.where("good is null")
    train = {"text": known, "metadata": known}
    views = {"text": "words", "metadata": "metadata"}
    for _ in range(ROUNDS):
        models = {name: _fit(train[name], views[name], name) for name in views}
        train = {"text": known.unionByName(_sure(models["metadata"], pool, "metadata")),
                 "metadata": known.unionByName(_sure(models["text"], pool, "text"))}
    models = {name: _fit(train[name], views[name], name) for name in views}
    combined = _fit(_both_raw(calibration, models), "scores", "combined")
    score = vector_to_array("combined_probability")[1]
    return combined.transform(_both_raw(with_views(docs), models)).select(
        "row", score.alias("score"), "text_score", "metadata_score", (score >= 0.5).alias("accepted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that the classifier accepts, with all their columns; rows of one doc_id are judged by their own texts."""
    return _scored(docs, labels).where("accepted").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document under ``root``."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
