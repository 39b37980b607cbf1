"""Text feature extraction: tokenization, hashed term counts and TF-IDF weights."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.operators.layout import collect_bounded
from cardiolake.operators.ranking import top_n_per_group
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.sources.scratch import checkpoint

BUCKETS = 2048
MAX_STOP_WORDS = 100_000


def collect_stop_words(words: DataFrame, max_words: int = MAX_STOP_WORDS) -> list[str]:
    """Collect the distinct lowercased words of a stop word table.

    The list is sent to every task, so exceeding ``max_words`` raises an error.
    """
    return sorted(
        {
            row.word.lower()
            for row in collect_bounded(words.select("word"), max_words, "stop words")
        }
    )


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return one row per text. Rows with the same ID are assumed to be exact duplicates."""
    return texts.select("text_id", "body", "sentiment").distinct()


def filter_labelled(texts: DataFrame) -> DataFrame:
    """Return the texts with a non-null sentiment."""
    return texts.filter(F.col("sentiment").isNotNull())


def term_stages(stop_words: Sequence[str]) -> list[Transformer]:
    """Return the pipeline stages that derive ``tokens``, ``kept_tokens`` and hashed ``term_counts`` from ``body``.

    Text is lowercased and split on ASCII whitespace only; punctuation and accents are preserved.
    """
    return [
        SQLTransformer(
            statement="SELECT *, coalesce(body, '') AS filled_body FROM __THIS__"
        ),
        RegexTokenizer(inputCol="filled_body", outputCol="tokens", pattern=r"\s+"),
        StopWordsRemover(
            inputCol="tokens",
            outputCol="kept_tokens",
            stopWords=list(stop_words),
            caseSensitive=True,
        ),
        _hashing_tf_stage(),
    ]


def with_terms(texts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Apply ``term_stages``. Spark prunes unused columns, so they are never computed."""
    return PipelineModel(term_stages(stop_words)).transform(texts)


def bucket_counts(terms: DataFrame) -> DataFrame:
    """Return term counts with one row per text and non-empty hash bucket."""
    entries = F.inline(F.arrays_zip(*_sparse_parts("term_counts"))).alias(
        "bucket", "term_count"
    )
    return terms.select("text_id", entries).withColumn(
        "term_count", F.col("term_count").cast("bigint")
    )


def bucket_report(terms: DataFrame) -> DataFrame:
    """Return each hash bucket's document frequency, IDF, distinct token count and most frequent token.

    Empty buckets are included.
    """
    bucket_indices, _ = _sparse_parts("term_counts")
    # Emit each text's tokens, its buckets and one all-null entry to count tokens, buckets and texts in a single pass.
    entry_type = "struct<token: string, bucket: int>"
    entries = F.concat(
        F.transform(
            "kept_tokens", lambda token: F.struct(token, F.lit(None)).cast(entry_type)
        ),
        F.transform(
            F.array_append(bucket_indices, None),
            lambda bucket: F.struct(F.lit(None), bucket).cast(entry_type),
        ),
    )
    counts = checkpoint(
        terms.select(F.inline_outer(entries)).groupBy("token", "bucket").count()
    )
    doc_freqs = counts.filter(F.col("bucket").isNotNull()).select(
        "bucket", F.col("count").alias("texts")
    )
    vocabulary = counts.filter(F.col("token").isNotNull())
    num_docs = (
        counts.filter("token IS NULL AND bucket IS NULL")
        .agg(F.coalesce(F.sum("count"), F.lit(0)))
        .scalar()
    )
    hashed = _hashing_tf_stage().transform(
        vocabulary.withColumn("kept_tokens", F.array("token"))
    )
    tokens = hashed.select(
        bucket_indices[0].alias("bucket"),
        F.struct(-F.col("count"), "token").alias("ranked"),
    )
    zero_counts = create_local_dataframe(
        terms.sparkSession,
        "bucket int, texts bigint",
        ((bucket, 0) for bucket in range(BUCKETS)),
    )
    buckets = (
        doc_freqs.union(zero_counts)
        .unionByName(tokens, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            F.sum("texts").alias("texts"),
            F.count("ranked").alias("distinct_tokens"),
            F.min("ranked")["token"].alias("top_token"),
        )
    )
    idf = _idf(num_docs, F.col("texts")).alias("idf")
    return buckets.select("bucket", "texts", idf, "distinct_tokens", "top_token")


def tfidf_vectors(terms: DataFrame) -> DataFrame:
    """Return each text's ``buckets`` in ascending order and their ``weights``, with IDF fitted on labelled texts."""
    train_df = filter_labelled(terms)
    if train_df.isEmpty():
        buckets, counts = _sparse_parts("term_counts")
        weights = F.array_repeat(F.lit(0.0), F.size(counts))
    else:
        terms = idf_stage().fit(train_df).transform(terms)
        buckets, weights = _sparse_parts("weights")
    return terms.select("text_id", buckets.alias("buckets"), weights.alias("weights"))


def idf_stage() -> IDF:
    """Return the pipeline stage that fits each bucket's IDF and scales ``term_counts`` into ``weights``."""
    return IDF(inputCol="term_counts", outputCol="weights", minDocFreq=0)


def top_terms(terms: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each sentiment's top tokens by TF-IDF weight. Uses raw tokens, as feature hashing is not reversible."""
    train_df = filter_labelled(terms)
    # Append each text's distinct tokens to its tokens to count term and document frequency in a single pass.
    exploded_tokens = train_df.select("sentiment", "kept_tokens").select(
        "sentiment",
        F.size("kept_tokens").alias("length"),
        F.posexplode(F.concat("kept_tokens", F.array_distinct("kept_tokens"))).alias(
            "place", "token"
        ),
    )
    is_occurrence = F.col("place") < F.col("length")
    counts = exploded_tokens.groupBy("sentiment", "token").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("texts"),
    )
    doc_freq = F.sum("texts").over(Window.partitionBy("token"))
    idf = _idf(train_df.agg(F.count("*")).scalar(), doc_freq)
    weighted = counts.withColumn("weight", F.col("occurrences") * idf)
    ranked = top_n_per_group(
        weighted, ["sentiment"], [F.desc("weight"), "token"], top_n, "term_rank"
    )
    return ranked.select("sentiment", "token", "term_rank", "occurrences", "weight")


def _hashing_tf_stage() -> HashingTF:
    return HashingTF(
        inputCol="kept_tokens", outputCol="term_counts", numFeatures=BUCKETS
    )


def _sparse_parts(vector_col: str) -> tuple[Column, Column]:
    vector_struct = F.unwrap_udt(vector_col)
    return vector_struct["indices"], vector_struct["values"]


def _idf(num_docs: Column, doc_freq: Column) -> Column:
    return F.log((num_docs + 1) / (doc_freq + 1))
