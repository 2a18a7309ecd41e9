"""Corpus processing jobs. Each applies one operator to a full input table and reports results for every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cohortkit.functions.draws import DEFAULT_SEED
from cohortkit.llm.chat import format_chats, extract_loss_texts, parse_turns
from cohortkit.llm.context_mixing import ContextMixingModel
from cohortkit.llm.decontamination import find_leaks
from cohortkit.llm.jaccard import JaccardJoin
from cohortkit.llm.packing import assemble_sequences, chunk_documents, pack
from cohortkit.llm.quality import assess_quality
from cohortkit.llm.sharding import write_shards
from cohortkit.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    PAGES,
    read_documents,
    spread,
)
from cohortkit.llm.tasks import store_step, write_new_table
from cohortkit.llm.token_records import read_token_records, write_token_records
from cohortkit.llm.tokens import TextEncoder, count_ids, tokenizer_path
from cohortkit.llm.toxicity import ToxicityModel, select_training_examples
from cohortkit.llm.unigrams import UnigramModel
from cohortkit.llm.warc import read_warc, write_warc
from cohortkit.operators.ranking import with_exclusive_prefix_sum
from cohortkit.sources.parquet import read_table
from cohortkit.sources.scratch import resolve_output_folder

__all__ = [
    "language_model_scores",
    "export_token_records",
    "quality_verdicts",
    "near_duplicate_groups",
    "export_near_duplicate_links",
    "toxicity_scores",
    "archive_pages",
    "packing_layout",
    "export_packed_sequences",
    "shard_documents",
    "benchmark_leaks",
    "export_chat_windows",
]

TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.7

_PACKED_END_ID = 1
_PIECE = ("doc_id", "piece", "ids_crc32")


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a context-mixing model and a unigram baseline, both trained on the corpus.

    One seventh of the documents is held out from training. ``score`` and ``base_score`` are log10 probabilities of the
    full text. Use ``bits_per_byte`` to compare texts of different lengths.
    """
    documents = read_documents(spark, input_dir)
    is_held_out = _in_fold(2, of=7)
    train_documents = documents.where(~is_held_out)
    model = ContextMixingModel.fit(train_documents)
    baseline = UnigramModel.fit(train_documents)
    passthrough_col = struct(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("coded")
    )
    return baseline.score(documents, passthrough_col).select(
        "carried.doc_id",
        "carried.held_out",
        "n_tokens",
        "n_known",
        lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        col("log10_probability").alias("base_score"),
        col("carried.coded.log10_probability").alias("score"),
        "carried.coded.bits_per_byte",
    )


def export_token_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write every document's token ids as checksummed binary records sorted by document id, then read them back.

    Returns each document's global token offset, its token count, and the CRC-32 of its token ids.
    """
    documents = read_table(spark, input_dir, DOCUMENTS)
    encoder = _load_encoder(tokenizer, end_id)
    records = read_token_records(
        write_token_records(
            documents, resolve_output_folder(spark, output_dir), encoder
        )
    )
    summary_cols = {"n_tokens": count_ids("token_ids"), "ids_crc32": crc32("token_ids")}
    summaries = store_step(records.withColumns(summary_cols).drop("token_ids"))
    return with_exclusive_prefix_sum(
        summaries, "file", ["offset"], "n_tokens", "start"
    ).select("doc_id", "start", *summary_cols)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's quality signals, and flag it as kept or rejected by a weighted vote of the rules."""
    assessed = assess_quality(read_documents(spark, input_dir), col("doc_id"))
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select(
        col("carried").alias("doc_id"),
        *signal_cols,
        "base_failed",
        "kept",
        "quality_probability",
    )


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Label every document with the smallest id in its connected component of exact and near duplicates."""
    join = JaccardJoin(
        read_documents(spark, input_dir),
        shingle_words=shingle_words,
        threshold=threshold,
    )
    return join.components().withColumnsRenamed(
        {"key": "doc_id", "component": "component_id"}
    )


def export_near_duplicate_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Write the similarity graph behind ``near_duplicate_groups``, and return each document's link count.

    ``members`` maps each document to the representative of its exact duplicates. ``links`` holds every linked pair of
    representatives with its similarity, and is quadratic in the size of a near-duplicate cluster.
    """
    join = JaccardJoin(
        read_documents(spark, input_dir),
        shingle_words=shingle_words,
        threshold=threshold,
    )
    folder = resolve_output_folder(spark, output_dir)
    write_new_table(join.members(), folder, "members")
    write_new_table(join.links(), folder, "links")
    return join.link_counts().withColumnRenamed("key", "doc_id")


def toxicity_scores(
    spark: SparkSession, input_dir: str, max_training_rows: int = 50_000
) -> DataFrame:
    """Score every document for toxicity, and classify scores of 0.7 or higher as toxic.

    A third of the labels is held out. The classifier is fitted on at most ``max_training_rows`` of the others.
    """
    score = (
        fit_toxicity_model(spark, input_dir, max_training_rows).score().alias("score")
    )
    scored = read_documents(spark, input_dir).select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_FROM).cast("int"))


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every page to WARC files with a merged capture index, and read all records back through that index."""
    index = write_warc(
        spread(read_table(spark, input_dir, PAGES)),
        resolve_output_folder(spark, output_dir),
    )
    fields = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return read_warc(index).select(
        *(f"record.{name}" for name in fields),
        "url_key",
        "index_position",
        "capture_no",
    )


def packing_layout(
    spark: SparkSession,
    input_dir: str,
    capacity: int = 4096,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, and return each chunk's placement."""
    return build_packing_layout(read_documents(spark, input_dir), capacity, tokenizer)


def export_packed_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    capacity: int = 4096,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the token ids of the sequences described by ``packing_layout``."""
    packed = pack(
        _build_chunks(read_documents(spark, input_dir), capacity, tokenizer),
        capacity,
        identity=_PIECE,
    )
    return write_new_table(
        assemble_sequences(packed),
        resolve_output_folder(spark, output_dir),
        "sequences",
    )


def shard_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_shards: int = 24,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle all documents, write them to shards, and return each document's shard and slot.

    ``law`` is the balancing strategy: row count. Adding shards later is not supported, so ``grown_shard`` is null.
    """
    shards = write_shards(
        read_table(spark, input_dir, DOCUMENTS),
        resolve_output_folder(spark, output_dir),
        n_shards,
        seed,
    )
    text_bytes = coalesce("record.text", lit("")).cast("binary")
    return shards.select(
        "record.doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(
    spark: SparkSession, input_dir: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and closest match and its span."""
    documents = read_documents(spark, input_dir)
    benchmark = read_table(spark, input_dir, BENCHMARK)
    leak_results = find_leaks(
        documents,
        benchmark,
        col("doc_id"),
        shingle_words=shingle_words,
        threshold=threshold,
    )
    return leak_results.select(
        col("carried").alias("doc_id"),
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        *(
            get("leaks", 0)[name].alias(name)
            for name in ("item_id", "similarity", "first_word", "n_words")
        ),
    )


def export_chat_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_tokens: int = 1024,
    history_tokens: int = 256,
) -> DataFrame:
    """Write all conversations as training windows with loss masks, and return an audit of the written output."""
    windows = format_chats(
        read_table(spark, input_dir, CONVERSATIONS), max_tokens, history_tokens
    )
    return audit_chat_windows(
        write_new_table(
            windows, resolve_output_folder(spark, output_dir), "chat_windows"
        )
    )


def fit_toxicity_model(
    spark: SparkSession, input_dir: str, max_training_rows: int = 50_000
) -> ToxicityModel:
    """Fit the classifier used by ``toxicity_scores``."""
    labels = read_table(spark, input_dir, LABELS).where(~_in_fold(1, of=3))
    documents = read_documents(spark, input_dir)
    return ToxicityModel.fit(
        select_training_examples(documents, labels, max_training_rows=max_training_rows)
    )


def build_packing_layout(
    documents: DataFrame, capacity: int = 4096, tokenizer: str | None = None
) -> DataFrame:
    """Return each chunk's document id, index, start, length and checksum, with its assigned sequence and offset."""
    return pack(
        _build_chunks(documents, capacity, tokenizer).drop("token_ids"),
        capacity,
        identity=_PIECE,
    )


def audit_chat_windows(windows: DataFrame) -> DataFrame:
    """Return per-conversation counts and SHA-256 digests of the turns and loss targets parsed from the windows.

    Partial digests cannot be merged, so this check, unlike formatting, collects a conversation's text into one row.
    Single-window conversations are hashed before the shuffle.
    """
    new_turns = F.filter(
        parse_turns("text"), lambda _, index: index >= col("n_context_turns")
    )
    parsed = windows.withColumns(
        {
            "new": new_turns,
            "loss": array_join(extract_loss_texts("text", "loss_spans"), ""),
        }
    )
    lines = transform(
        "new", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    texts = {"turns": array_join(lines, ""), "loss": col("loss")}
    is_single_window = col("is_whole")

    def build_digest_agg(name: str) -> Column:
        digest_or_text = when(is_single_window, sha2(texts[name], 256)).otherwise(
            texts[name]
        )
        concatenated = array_join(
            sort_array(
                collect_list(struct("first_token", digest_or_text.alias("text")))
            )["text"],
            "",
        )
        return (
            when(bool_and(is_single_window), concatenated)
            .otherwise(sha2(concatenated, 256))
            .alias(f"{name}_sha256")
        )

    return parsed.groupBy("conv_id").agg(
        F.sum(size("new")).alias("n_turns"),
        build_digest_agg("turns"),
        F.sum(length("loss")).alias("loss_chars"),
        build_digest_agg("loss"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
        F.max("n_tokens").alias("max_window_tokens"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _load_encoder(tokenizer: str | None, end_id: int) -> TextEncoder:
    return TextEncoder.from_file(tokenizer or tokenizer_path(TOKENIZER), end_id)


def _build_chunks(
    documents: DataFrame, capacity: int, tokenizer: str | None
) -> DataFrame:
    chunks = chunk_documents(
        documents, _load_encoder(tokenizer, _PACKED_END_ID).token_ids(), capacity
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))
