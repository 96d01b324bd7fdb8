"""Jobs that run the corpus operators on a directory of Parquet tables, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.functions.lists import evaluate_once
from spatecast.functions.parsing import finite_or_null
from spatecast.llm import (
    chat,
    importance,
    merkle,
    mixing,
    near_duplicates,
    packing,
    pieces,
    quality,
    records,
    search,
    sharding,
    tokens,
    toxicity,
    warc,
)
from spatecast.llm.columns import content_digest, null_to_empty
from spatecast.runtime import materialize, scratch_folder
from spatecast.settings import DEFAULT_RUN_AT
from spatecast.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Storage overhead per document, excluding its text.
_DOCUMENT_OVERHEAD_BYTES = 16
# Mixing weights, assigned to sources round-robin, and the word pattern used to measure source size.
_SOURCE_WEIGHTS = (3, 1, 2)
_WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``conversations``, ``embeddings``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, holding out a third of the labels for evaluation."""
    train_labels = corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(
        corpus_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scored_df = toxicity.with_toxicity(
        corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def format_conversations(turns_df: DataFrame) -> DataFrame:
    """Build each conversation's training text and loss mask from ``conv_id``, ``turn``, ``role`` and ``text``."""
    record = F.struct(
        *(null_to_empty(name).alias(name) for name in ("role", "text"))
    ).alias("record")
    return chat.with_formatted_text(
        chat.collect_turns(chat.with_turns(turns_df.select("conv_id", "turn", record)))
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format the conversations, then hash the turns and loss-span text parsed back from the formatted output."""
    formatted = F.col("formatted")
    trained_text = F.array_join(
        chat.extract_trained_texts(formatted, F.col("loss_spans")), ""
    )
    parsed_df = format_conversations(turns_df).select(
        "conv_id",
        evaluate_once(
            turns=chat.parse_turns(formatted),
            trained=trained_text,
            length=F.length(formatted),
        ),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("length").cast("bigint").alias("formatted_chars"),
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turn count and the digests of its formatted content."""
    return compute_conversation_digests(corpus_table(spark, data_dir, "conversations"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(
        corpus_table(spark, data_dir, "documents")
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids as a binary record, then read the records back and summarise them."""
    encoder = tokens.TokenEncoder(
        tokens.get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), end_id=2
    )
    sequences = tokens.with_token_ids(
        corpus_table(spark, data_dir, "documents"), encoder
    )
    path = out_dir or scratch_folder(spark, "records")
    records_df = records.read_records(
        records.write_records(sequences, path, encoder.id_bytes), path
    )
    return records_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def best_segmentations(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips to the original text."""
    model = pieces.PieceModel(
        tokens.get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    segmented_df = pieces.with_segmentations(
        corpus_table(spark, data_dir, "documents"), model
    )
    round_trip = (F.col("decoded") == null_to_empty("text")).alias("round_trip")
    return pieces.with_decoded_text(segmented_df, model).select(
        "doc_id", "ids", "nbest", round_trip
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, after quantising to steps of 1/256."""

    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * 256
        # Spark's floor returns a bigint, which would turn NaN and infinity into finite values.
        return F.floor(finite_or_null(scaled))

    vectors = corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def page_captures(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, with duplicate payloads as revisit records, and summarise the captures read back."""
    path = out_dir or scratch_folder(spark, "archives")
    manifest = warc.write_archives(
        corpus_table(spark, data_dir, "pages"), path, DEFAULT_RUN_AT
    )
    pages = warc.extract_pages(
        warc.assemble_captures(warc.read_archives(manifest, path, keep_payloads=False))
    )
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return pages.select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the metric rules, and the full cascade's verdict."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_rules = quality.metric_rules()
    sample_df = quality.with_quality_metrics(quality.sample_rows(docs))
    verdicts_df = quality.with_quality_verdict(
        quality.with_quality_metrics(docs),
        quality.standard_rules() | base_rules,
        sample_df,
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts_df.select(
        "doc_id",
        *metric_cols,
        (base_rules["few_words"] | base_rules["repeated_words"]).alias("base_failed"),
        "kept"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences, returning each document chunk with its binary ``ids`` and checksum."""
    encoder = tokens.TokenEncoder(
        tokens.get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), end_id=1
    )
    checksum = tokens.ids_crc32("ids", encoder.id_bytes).alias("ids_crc32")
    return packing.pack_along_curve(docs, encoder).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(
        corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    ``grown_shard`` is null because size-based assignments are not guaranteed to be stable across shard counts.
    """
    text = null_to_empty("text")
    metadata_df = corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + _DOCUMENT_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        content_digest(text).alias("group"),
    )
    sharded_df = sharding.shard_evenly(materialize(metadata_df), shards)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    docs = corpus_table(spark, data_dir, "documents")
    word_count = F.regexp_count(null_to_empty("text"), F.lit(_WORD))
    sizes_df = docs.select("doc_id", "source", word_count.cast("bigint").alias("size"))
    mixed_df = mixing.mix_sources(
        sizes_df, mixing.assign_cyclic_weights(docs, _SOURCE_WEIGHTS)
    )
    source_cols = (
        F.col("draws")[0][name].alias(name) for name in ("source_size", "target")
    )
    return mixed_df.select("doc_id", "size", *source_cols, "taken", "source")


def audit_digests(docs: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return each document's Merkle manifest entry, its proof digest, and whether it is intact in ``replica_df``."""
    audited_df = merkle.verify_dataset(merkle.build_manifest(docs), replica_df)
    proof_digest = F.sha2(F.array_join("proof.sibling", ""), 256).alias("proof_sha256")
    return audited_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank in the 25% resample."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    log_ratios = importance.fit_log_ratios(
        docs, corpus_table(spark, data_dir, "benchmark")
    )
    resampled_df = importance.resample(
        importance.with_importance(docs, log_ratios).drop("text")
    )
    return resampled_df.select("doc_id", "n_features", "weight", "score", "rank")
