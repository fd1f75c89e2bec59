"""Models learned with Spark MLlib: language identification, an emotion classifier,
hashtag themes and word vectors.

Feature extraction is DataFrame work (cleaning, n-grams, hashing); fitting uses
MLlib estimators, which train with distributed passes over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.hashedfeatures import word_and_trigram_counts
from postlens.functions.text import clean_col, tokens_col
from postlens.llm.shipping import ship_package
from postlens.operators.hashtags import carried_terms
from postlens.operators.posts import resolved_text
from postlens.sources.store import written

LANGUAGES = ("en", "it", "es", "fr", "de", "pt")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    MLlib fitting makes several passes over its input; the cache only lets the
    eager checkpoint compute the rows once and is released right after.
    """
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def language_identification(distinct: DataFrame, stopwords: list[str], holdout_mod: int = 10) -> DataFrame:
    """``(id, predicted_lang)`` for every distinct status with non-empty resolved text.

    Labelled statuses are originals with one of six languages and at least three
    tokens; those whose id is divisible by ``holdout_mod`` are kept out of
    training so accuracy can be measured on them. A multinomial naive Bayes over
    hashed counts of clean words (stop words kept) and of character trigrams of
    the lower-cased raw text is fitted in one pass.
    """
    ship_package(distinct.sparkSession)
    base = distinct.select("id", F.lower(F.trim(F.col("lang"))).alias("lang"), resolved_text().alias("text"),
                           F.col("retweeted_status").isNull().alias("original"))
    base = base.where(F.col("text").isNotNull() & (F.col("text") != "")).withColumn("clean", clean_col(F.col("text")))
    raw = F.concat(F.lit(" "), F.lower(F.regexp_replace("text", "https?://[^ ]*|\\s+", " ")), F.lit(" "))
    # Training and prediction each read the texts; vectors would take several times their space.
    base = written(base.select("id", "lang", "original", "clean", raw.alias("raw")), "languages")
    labelled = base.where(F.col("original") & F.col("lang").isin(*LANGUAGES) & (F.size(tokens_col(F.col("clean"), stopwords)) >= 3))
    train = labelled.where(F.pmod(F.col("id"), F.lit(holdout_mod)) != 0)
    features = word_and_trigram_counts(F.col("clean"), F.col("raw"), 1 << 18)
    indexer = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc")
    nb = NaiveBayes(smoothing=0.1, modelType="multinomial")
    model = Pipeline(stages=[indexer, nb]).fit(train.select("lang", features.alias("features")))
    labels = model.stages[0].labels
    pred = model.transform(base.select("id", features.alias("features")))
    back = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels)
    return back.transform(pred).select("id", "predicted_lang")


EMOTIONS = ("like", "sad", "angry", "hilarious")


def dominant_emotion(scored: DataFrame) -> DataFrame:
    """Label scored posts with their highest share (ties in the order like, sad, angry, hilarious)."""
    best = F.greatest(*[F.col(f"{e}_pct") for e in EMOTIONS])
    label = F.lit(None).cast("string")
    for e in reversed(EMOTIONS):
        label = F.when(F.col(f"{e}_pct") == best, F.lit(e)).otherwise(label)
    return scored.withColumn("emotion", F.when(F.col("neutral") == 0, label))


def emotion_classifier(posts_scored: DataFrame) -> DataFrame:
    """Learn emotion from the tokens of lexicon-scored posts; score every post.

    ``posts_scored`` holds ``id, topic, tokens`` and the lexicon shares. Posts
    with lexicon hits are the training set (label: dominant emotion);
    TF-IDF features feed a multinomial logistic regression. Output per post:
    the lexicon label (null when neutral), the predicted emotion and its
    probability, so the posts the lexicons miss get a score.
    """
    # Scoring and tokenising run once; the fitting passes read the checkpoint.
    labelled = materialise(dominant_emotion(posts_scored))
    train = labelled.where(F.col("emotion").isNotNull())
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    indexer = StringIndexer(inputCol="emotion", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")
    model = Pipeline(stages=[tf, idf, indexer, lr]).fit(train)
    labels = model.stages[2].labels
    scored = model.transform(labelled.withColumnRenamed("emotion", "lexicon_emotion"))
    back = IndexToString(inputCol="prediction", outputCol="predicted_emotion", labels=labels)
    out = back.transform(scored)
    return out.select(
        "id", "topic", "lexicon_emotion", "predicted_emotion",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def hashtag_profiles(distinct: DataFrame, dims: int = 128) -> DataFrame:
    """``(term, n_statuses, features)``: each hashtag's co-occurrence counts hashed into ``dims`` buckets.

    Pair counts are aggregated first, then folded into at most ``dims`` buckets
    per hashtag, so the per-hashtag vector is bounded however popular the tag.
    ``features`` is null for hashtags that never share a status with another one.
    """
    tags = carried_terms()
    per_status = distinct.select(F.array_sort(tags).alias("tags")).where(F.size("tags") >= 1)
    occ = per_status.select(F.explode("tags").alias("term"), "tags")
    counts = per_status.select(F.explode("tags").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_statuses"))
    pairs = occ.select("term", F.explode("tags").alias("other")).where(F.col("term") != F.col("other"))
    bucket = F.pmod(F.xxhash64("other"), F.lit(dims)).cast("int")
    cells = pairs.groupBy("term", bucket.alias("b")).agg(F.count(F.lit(1)).cast("double").alias("v"))
    vec = cells.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("b", "v"))).alias("m"), F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")
    )
    unit = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)),
                       lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)) / F.col("norm"))
    feats = vec.select("term", array_to_vector(unit).alias("features"))
    return counts.join(feats, "term", "left")


#: Cluster of the hashtags that never share a status with another one.
ALONE = -1


def hashtag_clusters(distinct: DataFrame, k: int = 8, dims: int = 128, seed: int = 7) -> DataFrame:
    """``(term, cluster, n_statuses)`` of every hashtag: k-means themes over their co-occurrence profiles.

    Hashtags that never share a status with another tag have no profile to
    compare; they form the cluster ``ALONE``.
    """
    prof = materialise(hashtag_profiles(distinct, dims))
    known = prof.where(F.col("features").isNotNull())
    alone = prof.where(F.col("features").isNull()).select("term", F.lit(ALONE).alias("cluster"), "n_statuses")
    n = known.count()
    if n == 0:
        return alone
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(known)
    return model.transform(known).select("term", F.col("cluster").cast("int").alias("cluster"), "n_statuses").unionByName(alone)


#: Fewest tokens that are worth a training task of their own.
TOKENS_PER_TASK = 1_000_000


def training_tasks(n_tokens: int, slots: int) -> int:
    """In how many tasks to train word vectors: one per ``TOKENS_PER_TASK`` tokens, at most one per slot of the cluster.

    Each task trains on its share of the texts and the results are averaged after
    every pass. So a task needs enough text to learn from, and more tasks than
    run at once would only make the vectors worse.
    """
    return max(1, min(slots, n_tokens // TOKENS_PER_TASK))


def word_embeddings(tokenized: DataFrame, size: int = 32, min_count: int = 5, seed: int = 11) -> DataFrame:
    """``(term, n, vector)``: word2vec vectors of the tokens (words seen at least ``min_count`` times)."""
    tokenized = materialise(tokenized.select("tokens"))
    docs = tokenized.where(F.size("tokens") >= 2)
    n_tokens = docs.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0))).first()[0]
    w2v = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol="tokens", outputCol="v", maxIter=3,
                   windowSize=5, numPartitions=training_tasks(n_tokens, tokenized.sparkSession.sparkContext.defaultParallelism))
    model = w2v.fit(docs)
    vectors = model.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vector"))
    freq = tokenized.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return vectors.join(freq, "term").select("term", "n", "vector")
