"""Identify languages by fusing the text with what its markup, address and host suggest.

Each language has a likelihood of a text's byte trigrams, learnt from a bounded sample. The
text's own verdict is counted by declared language, address suffix and host in grouped
aggregations; these counts give the likelihood of the declaration and a prior for the host,
which is smoothed towards its suffix and that towards the whole corpus. Bayes' rule joins
them, leaving a document's own vote out of its prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.hashing import text_chunks
from tablescrub.llm.tables import BROADCAST_ROWS, materialise, small_side
from tablescrub.sources.tables import read_table

#: Texts per language from which trigram counts are learnt, at most.
SAMPLE = 2_000

#: Trigrams beyond which a longer text adds no certainty: its neighbouring trigrams are not independent.
EVIDENCE = 60

#: Votes that a host's suffix, and a suffix's corpus, are worth.
STRENGTH = 10.0

#: The hypothesis of none of the known languages: every trigram is equally likely.
UNKNOWN = "und"

_SLOTS = 1 << 16
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
#: Bytes of words: letters, space and whatever is beyond ASCII.
_WORDLY = np.isin(np.arange(256), [32, *range(65, 91), *range(97, 123), *range(128, 256)])


def trigram_slots(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A slot per byte for the trigram that starts there.

    The last slot, which says nothing, stands for trigrams that leave their text or hold digits or marks.
    """
    low = np.concatenate((_LOWER[data], np.zeros(2, np.uint32)))
    code = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    slots = ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    wordly = np.concatenate((_WORDLY[data], [False, False]))
    slots[~(wordly[:-2] & wordly[1:-1] & wordly[2:])] = _SLOTS
    for back in (1, 2):
        ends = offsets[1:] - back
        slots[ends[ends >= offsets[:-1]]] = _SLOTS
    return slots


def language_tag(declared: Column) -> Column:
    """The language of a declaration, in lower case and without script or region: EN, en-US and en_GB are en."""
    return F.nullif(F.lower(F.trim(F.split(declared, "[-_]")[0])), F.lit(""))


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and log-likelihoods of trigram slots, from rows of (text, lang) and perhaps doc_id.

    Every declared language is learnt. Its sample meets in one task, which returns one row of
    the table; a row takes 256 KB in each process that scores texts.
    """
    known = docs.withColumn("lang", language_tag(F.col("lang"))).where("lang is not null and text is not null")
    sizes = small_side(materialise(known.groupBy("lang").agg(F.count("*").alias("texts")), "language-sizes"))
    # The id, where there is one, tells copies apart: else a text with many copies would be drawn whole.
    row = [c for c in ("doc_id", "text") if c in docs.columns]
    # All bits of the hash count, so that the smallest shares still draw texts.
    drawn = known.join(sizes, "lang").where(F.shiftrightunsigned(F.xxhash64(*row), 1) / F.lit(2.0**63) < F.lit(float(sample)) / F.col("texts"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def learnt() -> pa.RecordBatch:
            # A tenth of the weight is spread evenly, so that a rare trigram speaks against no language alone.
            likely = np.log(0.9 * total[:_SLOTS] / max(total[:_SLOTS].sum(), 1) + 0.1 / _SLOTS).astype(np.float32)
            return pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([likely.tobytes()], pa.binary())], ["lang", "likely"])

        lang, total = None, np.zeros(_SLOTS + 1, np.int64)
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for row, _, data, offsets in text_chunks(batch, "text"):
                slots = trigram_slots(data, offsets)
                for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    if langs[row + k] != lang:
                        if lang is not None:
                            yield learnt()
                        lang, total = langs[row + k], np.zeros(_SLOTS + 1, np.int64)
                    total += np.bincount(slots[a:b], minlength=_SLOTS + 1)
        if lang is not None:
            yield learnt()

    by_language = drawn.select("text", "lang").repartition("lang").sortWithinPartitions("lang")
    rows = materialise(by_language.mapInArrow(learn, "lang string, likely binary"), "language-likelihoods")
    names = sorted(r["lang"] for r in rows.select("lang").collect())
    places = {lang: k for k, lang in enumerate(names)}
    table = np.zeros((len(names) + 1, _SLOTS + 1), np.float32)
    for r in rows.toLocalIterator():
        table[places[r["lang"]], :_SLOTS] = np.frombuffer(r["likely"], np.float32)
    table[-1, :_SLOTS] = -np.log(_SLOTS)
    return names, table


def _posterior(logs: np.ndarray) -> np.ndarray:
    """Probabilities from unnormalised logarithms, by row."""
    raised = np.exp(logs - logs.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def text_likelihoods(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``likelihood``, one log-likelihood per language, the unknown one last, and ``own``, their probabilities."""
    others = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text") + ", likelihood array<double>, own array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                sums = np.zeros((end - row, len(table)))
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                if len(full):
                    slots = trigram_slots(data, offsets)
                    for k, likely in enumerate(table):
                        sums[full, k] = np.add.reduceat(likely[slots], offsets[full], dtype=np.float64)
                    sums *= np.minimum(1.0, EVIDENCE / np.maximum(size, 1))[:, None]
                arrays = [batch.column(c).slice(row, end - row) for c in others]
                lists = [pa.ListArray.from_arrays(np.arange(0, sums.size + 1, len(table), dtype=np.int32), x.reshape(-1)) for x in (sums, _posterior(sums))]
                yield pa.RecordBatch.from_arrays([*arrays, *lists], [*others, "likelihood", "own"])

    return docs.mapInArrow(run, schema)


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """(id, language, probability) for every row of (id, text, declared, suffix, host).

    The last three may be null: then they are no evidence. Null, empty and blank texts are
    ``UNKNOWN`` with probability 1, as is every text if no language was learnt. Repeated rows
    get equal results; a host's votes are added before any exchange, so none is too large.
    """
    every = np.array([*names, UNKNOWN], object)
    scored = materialise(
        text_likelihoods(docs.select("id", "text", language_tag(F.col("declared")).alias("declared"), "suffix", "host",
                                     F.coalesce(F.length(F.trim("text")) > 0, F.lit(False)).alias("has_text")), table),
        "language-votes",
    )
    votes = F.array(*[F.expr(f"coalesce(sum(own[{k}]) filter (where has_text), 0D)") for k in range(len(every))])
    grouped = lambda key: small_side(materialise(scored.where(F.col(key).isNotNull()).groupBy(key).agg(votes.alias(f"by_{key}")), f"language-by-{key}"), 8 * BROADCAST_ROWS // max(8, len(every)))
    corpus = np.array(scored.agg(votes.alias("votes")).first()["votes"])
    base = (corpus + 1) / (corpus.sum() + len(every))
    joined = scored
    for key in ("declared", "suffix", "host"):
        joined = joined.join(grouped(key), key, "left")

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, (1 << 20) // len(every))
        for whole in batches:
            for batch in (whole.slice(k, step) for k in range(0, whole.num_rows, step)):
                def votes_of(name: str) -> np.ndarray:
                    column, found = batch.column(name), np.zeros((batch.num_rows, len(every)))
                    found[column.is_valid().to_numpy(False)] = column.flatten().to_numpy(False).reshape(-1, len(every))
                    return found

                own = votes_of("own")
                spare = {key: np.maximum(votes_of(f"by_{key}") - own, 0) for key in ("declared", "suffix", "host")}
                prior = base
                for key in ("suffix", "host"):
                    prior = (spare[key] + STRENGTH * prior) / (STRENGTH + spare[key].sum(1, keepdims=True))
                # P(declared | language): votes for the language among texts so declared, over all its votes.
                said = np.log((spare["declared"] + 0.5) / (corpus + 1)) * batch.column("by_declared").is_valid().to_numpy(False)[:, None]
                fused = _posterior(votes_of("likelihood") + np.log(prior) + said)
                known = batch.column("has_text").to_numpy(False).astype(bool) & bool(names)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.where(known, every[fused.argmax(1)], UNKNOWN), pa.string()), pa.array(np.where(known, fused.max(1), 1.0))],
                    ["id", "language", "probability"],
                )

    evidence = joined.select("id", "has_text", "likelihood", "own", "by_declared", "by_suffix", "by_host")
    return evidence.mapInArrow(fuse, f"id {docs.schema['id'].dataType.simpleString()}, language string, probability double")


def _document_evidence(docs: DataFrame) -> DataFrame:
    """Documents name their source, which serves as the host, and the language that was declared."""
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in a known language, unchanged; an id goes only if all its texts are unknown."""
    found = identify_languages(_document_evidence(docs), *learn_languages(docs))
    rejected = found.groupBy("id").agg(F.bool_and(F.col("language") == UNKNOWN).alias("gone")).where("gone and id is not null")
    rejected = small_side(materialise(rejected.select(F.col("id").alias("doc_id")), "language-rejected"))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document from its text, source and declared language."""
    docs = read_table(spark, base_dir, "documents")
    return identify_languages(_document_evidence(docs), *learn_languages(docs)).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page from its text, its html element, the suffix of its address and its host."""
    pages = read_table(spark, base_dir, "pages")
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?(?:</\1|\z)", " "), r"<[^>]*+>", " ")
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1), F.lit(""))
    evidence = pages.select(F.col("page_id").alias("id"), text.alias("text"), declared.alias("declared"), F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))
    return identify_languages(evidence, *learn_languages(read_table(spark, base_dir, "documents"))).withColumnRenamed("id", "page_id")
