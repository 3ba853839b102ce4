"""Language classification of files from their name and content.

The upstream source labels each tree entry with a language.  This job learns
that labelling with Spark ML, so it can be applied to files the source left
unlabelled: features are the lower-cased file name, its extension and every
word of the whole content (hashed), and a multinomial logistic regression is
trained on the labelled files.  Files are split into training and held-out
sets by a hash of their blob id, so one content never sits in both.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetrail.functions.text import as_text
from codetrail.operators.graph import cut_lineage
from codetrail.operators.languages import classify_languages, learn_lookup
from codetrail.sources.history import History

# 65,536 hashed features x about 20 labels keeps the gradient that every
# optimiser step aggregates on the driver near 10 MB.
NUM_FEATURES = 1 << 16
NAME_FEATURES = 1 << 12
#: Files of one language that the model learns from, at most.
TRAINING_FILES = 20_000


def word_vectors(spark: SparkSession, blob_ids: DataFrame, blobs: DataFrame) -> DataFrame:
    """The hashed words of each content, worked out once however many paths carry it.

    A missing or null content has no words.
    """
    words = F.filter(F.split(F.lower(as_text("content")), r"[^a-z0-9_]+"), lambda w: F.length(w) > 0)
    contents = (blob_ids.select("blob_id").distinct().join(blobs.select("blob_id", "content"), "blob_id", "left")
                .select("blob_id", F.coalesce(words, F.array().cast("array<string>")).alias("words")))
    hashed = HashingTF(inputCol="words", outputCol="word_vector", numFeatures=NUM_FEATURES, binary=True).transform(contents)
    return cut_lineage(spark, hashed.select("blob_id", "word_vector"))


def file_features(files: DataFrame, vectors: DataFrame) -> DataFrame:
    """``files`` with a column ``features``: the words of the content, the file name and its extension."""
    name = F.lower(F.regexp_extract("path", r"[^/]*$", 0))
    named = files.withColumn("names", F.array(F.concat(F.lit("name:"), name), F.concat(F.lit("ext:"), F.regexp_extract(name, r"\.([^.]+)$", 1))))
    named = HashingTF(inputCol="names", outputCol="name_vector", numFeatures=NAME_FEATURES, binary=True).transform(named)
    both = named.join(vectors.withColumnRenamed("blob_id", "of"), F.col("blob_id").eqNullSafe(F.col("of")))
    return VectorAssembler(inputCols=["word_vector", "name_vector"], outputCol="features").transform(both).select(*files.columns, "features")


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` files of each language, chosen by hash, so that a rerun learns the same."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("path", "blob_id"), "path", "blob_id")
    return labelled.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).drop("n")


def held_out(blob_id: str = "blob_id", percent: int = 20):
    return (F.abs(F.xxhash64(blob_id)) % 100) < percent


def train_language_model(labelled: DataFrame, max_iter: int = 30):
    indexer = StringIndexer(inputCol="lang", outputCol="label", handleInvalid="skip")
    lr = LogisticRegression(maxIter=max_iter, regParam=1e-4, family="multinomial")
    model = Pipeline(stages=[indexer, lr]).fit(labelled)
    labels = model.stages[0].labelsArray[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels)
    return model, to_label


def language_classifier(spark: SparkSession, source, held_out_percent: int = 20,
                        per_language: int = TRAINING_FILES) -> DataFrame:
    """Train on labelled files, then label the held-out files (to measure the
    model) and the files without a language (to fill them in).

    The model learns from at most ``per_language`` files of each language; every
    held-out and unlabelled file is labelled.

    Columns path, blob_id, lang (null when unlabelled), predicted_lang, split
    ('held_out' or 'unlabelled').
    """
    h = History.of(spark, source)
    files = h.tree_entries.select("path", "blob_id", "lang").distinct()
    vectors = word_vectors(spark, files, h.blobs)
    labelled, test = F.col("lang").isNotNull(), held_out(percent=held_out_percent)
    model, to_label = train_language_model(file_features(training_sample(files.filter(labelled & ~test), per_language), vectors))
    to_score = (files.filter(~labelled | test)
                .withColumn("split", F.when(labelled, "held_out").otherwise("unlabelled")))
    # the indexer skips rows without a known label, so the regression is applied alone
    scored = to_label.transform(model.stages[1].transform(file_features(to_score, vectors)))
    return scored.select("path", "blob_id", "lang", "predicted_lang", "split")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of held-out files whose predicted language equals their label."""
    test = predictions.filter(F.col("split") == "held_out")
    return test.agg(F.avg((F.col("lang") == F.col("predicted_lang")).cast("double")).alias("accuracy"),
                    F.count(F.lit(1)).alias("files"))


def language_lookup_agreement(spark: SparkSession, source, held_out_percent: int = 20) -> DataFrame:
    """How well a file-name lookup reproduces the source's labels.

    The lookup is learnt from the training share of labelled files and
    applied to the held-out share; per label: files, files the lookup labels
    the same, and files it cannot label.
    """
    h = History.of(spark, source)
    files = h.tree_entries.select("path", "blob_id", "lang").distinct()
    labelled = files.filter(F.col("lang").isNotNull())
    by_name, by_ext = learn_lookup(labelled.filter(~held_out(percent=held_out_percent)))
    scored = classify_languages(labelled.filter(held_out(percent=held_out_percent)), by_name, by_ext)
    return (scored.groupBy("lang")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(F.col("predicted_lang") == F.col("lang"), 1)).alias("agreeing"),
                 F.count(F.when(F.col("predicted_lang").isNull(), 1)).alias("unlabelled")))
