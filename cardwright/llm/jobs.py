"""Ready-to-run corpus jobs over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.llm import clustering, decontamination, embeddings, language, lines, manifest, mixing, ngrams, packing, pages, secrets, tokens, topk
from cardwright.session import cut_lineage


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    held_out marks the quarter (by checksum of the id) that was not learned from.
    """
    docs = table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train_language_model(docs.where(~F.coalesce("held_out", F.lit(False))))
    return language.predict_language(docs, model, keep=["doc_id", "held_out"])


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds a 512-token window."""
    return tokens.count_tokens(table(spark, root, "documents"), tokens.tokenizer_path("byte_bpe_50k.json"), limit=512)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials, access keys and long hexadecimal runs in every document."""
    versions = table(spark, root, "documents").select("doc_id", "text").withColumn("content", secrets.content_address(F.col("text")))
    ledger = cut_lineage(secrets.scan_unseen(versions), "ledger")
    found = secrets.findings_by_path(versions, ledger)
    return (found.withColumn("spans", secrets.span_list())
            .select("doc_id", *[F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in secrets.RULES],
                    F.sha2("spans", 256).alias("base_sha256"), "spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix: how many words it takes from each document."""
    mix = mixing.mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share at least 90 percent of their three-word sequences."""
    return ngrams.similar_documents(table(spark, root, "documents"), size=3, percent=90).drop("class")


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return embeddings.near_vectors(table(spark, root, "embeddings"), least=0.98)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector,
    on components scaled to whole numbers."""
    vectors = table(spark, root, "embeddings").where(embeddings.usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    scaled = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("v"))
    return topk.top_k(scaled.where("id % 100 = 0"), scaled, k=10)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8192 tokens."""
    return packing.pack_texts(table(spark, root, "documents"), tokens.tokenizer_path("byte_bpe_50k.json"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that repeat or resemble an earlier one."""
    return lines.dedup_lines(table(spark, root, "documents")).select("doc_id", "n_lines", "dropped_lines", "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    found = pages.main_text(table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def embedding_clusters(spark: SparkSession, root: str, clusters: int = 40, rounds: int = 5, dims: int = 64) -> DataFrame:
    """Clusters of the embeddings, on components scaled to whole numbers.

    Vectors of another length or with a null or non-finite component are left out.
    The starting centroids are drawn by a hash of the id.
    """
    vectors = table(spark, root, "embeddings").where(embeddings.usable(F.col("embedding")) & (F.size("embedding") == dims))
    scaled = vectors.select(F.col("vec_id").alias("key"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    drawn = scaled.withColumn("draw", F.sha2(F.concat(F.lit("2:"), F.col("key").cast("string")), 256)).orderBy("draw", "v").limit(clusters)
    first = (drawn.agg(F.array_sort(F.collect_list(F.struct("draw", "v"))).alias("all"))
             .select(F.posexplode("all").alias("cluster", "c")).select("cluster", "c.v"))
    rows, centroids = clustering.cluster_vectors(scaled, first, rounds, dims)
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row per cluster
    named = centroids.select("cluster", F.sha2(F.array_join(F.col("v").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return (rows.join(F.broadcast(sums.join(named, "cluster")), "cluster")
            .select(F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proofs of all documents, by source."""
    return manifest.build_manifest(table(spark, root, "documents"), MANIFEST_COLUMNS)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words and more in every document."""
    found = decontamination.overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items")
