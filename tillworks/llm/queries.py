"""Jobs that run each corpus operator on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Digests allow comparing runs without their full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import neighbours
from tillworks.llm.decontamination import find_contamination
from tillworks.llm.jaccard import jaccard_join
from tillworks.llm.license_texts import BASE_NAMES
from tillworks.llm.licenses import find_licenses
from tillworks.llm.mixing import mix_sources
from tillworks.llm.pseudo_likelihood import pseudo_likelihood, train_masked_model
from tillworks.llm.quality import score_quality, train_quality
from tillworks.llm.secret_labels import build_weakly_labelled_findings
from tillworks.llm.secret_scan import RULES, find_secrets, train_scanner
from tillworks.llm.substrings import remove_repeated_passages
from tillworks.llm.toxicity import score_toxicity, train_toxicity


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``source`` directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's match count per base rule, the matches' digest, and all secrets as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    docs = read_table(spark, source, "documents")
    return find_secrets(
        docs, train_scanner(build_weakly_labelled_findings(docs))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, source, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return jaccard_join(read_table(spark, source, "documents"), count_links=False)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the labels (``held_out``) are reserved for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(5, 0)
    model = train_toxicity(docs, read_table(spark, source, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, 0.5)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    docs = read_table(spark, source, "documents")
    return pseudo_likelihood(docs, train_masked_model(docs))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Build a training schedule with more balanced sources, with one row per sampled copy of a document."""
    mixture = mix_sources(read_table(spark, source, "documents"))
    return mixture.select("doc_id", "source", "n_tokens", "epoch", "position")


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's match positions for the four base license names, all its labels, and its top score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_NAMES)
    )
    return find_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return removed word counts and remaining-text digests."""
    deduplicated = remove_repeated_passages(read_table(spark, source, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality. One quarter of the labels (``held_out``) are reserved for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(4, 2)
    model = train_quality(docs, read_table(spark, source, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, 0.7)


JOBS = (
    secret_scan,
    nearest_neighbours,
    near_duplicate_groups,
    benchmark_contamination,
    toxicity_scores,
    language_model_scores,
    source_mix,
    license_scan,
    repeated_passages,
    quality_scores,
)
