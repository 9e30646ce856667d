"""Redaction of personal data (PII) and of the context words that could be used to re-identify it.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016). The
protected entities are the direct identifiers in the corpus. An entity e has information content -log p(e), and a term
t anywhere in the same document discloses their pointwise mutual information (PMI), log p(e, t) / (p(e) p(t)). All
three probabilities are relative document frequencies. In documents that contain the entity, every occurrence of a term
that reaches the disclosure threshold is generalised to its prefix (stem), or removed if the stem also reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh64_digest, xxh128_digest

from tallycast.llm.documents import (
    select_id_and_text,
    row_key,
    to_valid_text,
    unique_column_name,
)
from tallycast.llm.identifiers import IDENTIFIER_KINDS, Identifier, find_identifiers
from tallycast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    preaggregate_counts,
)
from tallycast.llm.words import TokenizedTexts, hash_ranges
from tallycast.operators.grouping import broadcast_if_small
from tallycast.workspace import materialize, materialize_as_parquet

GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (*IDENTIFIER_KINDS, GENERALISED, REMOVED)

# A single corpus scan emits three record types. Each populates its own struct column and leaves the other two null.
_EVIDENCE_SCHEMA = """
    frequency struct<term: long, documents: long>,
    mention struct<key: binary, kind: string, start: long, end: long>,
    holder struct<key: binary, wording: binary, entities: array<long>, text: string>
"""
_CONTEXT_TERMS_SCHEMA = """
    wording binary, copies long, entities array<struct<entity: long, with_entity: long>>, terms array<long>
"""
_WORD_SPANS_SCHEMA = (
    "wording binary, spans array<struct<kind: string, start: long, end: long>>"
)
_ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class DisclosureSettings:
    """Thresholds that determine when a word discloses an entity.

    The word must disclose at least the fraction ``max_disclosure`` of the entity's information content, regardless of
    the distance between them. They must also co-occur in at least ``min_contexts`` distinct texts, because duplicates
    of a single text are not evidence of an association. A generalised word keeps its first ``stem_chars`` characters.
    """

    max_disclosure: float = 0.8
    min_contexts: int = 2
    stem_chars: int = 3


def find_personal_data(
    documents: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return the ``doc_id`` and sensitive ``spans`` of each input row.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted by start, then in
    ``SPAN_KINDS`` order. A text without an identifier has no spans.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null or duplicate id are each
    returned and counted as separate documents. Other columns are ignored, and empty input returns no rows.
    """
    spans = _find_sensitive_spans(documents, settings)
    doc_keys = select_id_and_text(documents).select("doc_id", row_key().alias("key"))
    return doc_keys.join(spans, "key", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def sanitise(
    documents: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Redact the spans found by ``find_personal_data``, preserving all rows and columns of ``documents``.

    A generalised word is replaced by its stem and ``*``, and any other span by its kind in brackets, such as
    ``[email]``. Overlapping spans are merged. Texts without spans, including nulls, are unchanged.
    """
    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "spans")
    annotated = documents.join(
        _find_sensitive_spans(documents, settings).toDF(key_col, spans_col),
        row_key() == col(key_col),
        "left",
    )

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                text and _redact_spans(text, spans, settings.stem_chars)
                for text, spans in pairs
            ],
            texts.type,
        )

    redacted_text = redact(when(isnotnull(spans_col), to_valid_text()), spans_col)
    return annotated.withColumn("text", coalesce(redacted_text, "text")).drop(
        key_col, spans_col
    )


def _find_sensitive_spans(
    documents: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Return the sorted ``spans`` of each ``key`` that has any, with a broadcast hint if the result is small."""
    texts = select_id_and_text(documents).select(row_key().alias("key"), "text")
    evidence = materialize_as_parquet(
        map_batches(texts, partial(_extract_evidence, settings), _EVIDENCE_SCHEMA),
        "disclosure-evidence",
    )
    frequencies, mentions, entity_docs = (
        evidence.filter(isnotnull(record_type)).select(f"{record_type}.*")
        for record_type in evidence.columns
    )
    contexts = materialize_as_parquet(
        _build_entity_contexts(entity_docs, settings), "disclosure-contexts"
    )
    cooccurrences = (
        map_batches(contexts, partial(_extract_terms, settings), _CONTEXT_TERMS_SCHEMA)
        .select("wording", "copies", "terms", inline("entities"))
        .select(
            "wording", "copies", "entity", "with_entity", explode("terms").alias("term")
        )
    )
    disclosing_pairs = materialize(
        _find_disclosing_pairs(cooccurrences, frequencies, documents.count(), settings)
    )
    texts_to_redact = (
        cooccurrences.join(
            broadcast_if_small(disclosing_pairs), ["entity", "term"], "semi"
        )
        .groupBy("wording")
        .agg(collect_set("term").alias("terms"))
        .join(contexts.select("wording", "text"), "wording")
    )
    word_spans = (
        map_batches(
            texts_to_redact, partial(_find_word_spans, settings), _WORD_SPANS_SCHEMA
        )
        .join(entity_docs.select("key", "wording"), "wording")
        .select("key", inline("spans"))
    )
    spans = (
        mentions.union(word_spans)
        .groupBy("key")
        .agg(_collect_sorted_spans().alias("spans"))
    )
    return broadcast_if_small(materialize(spans))


def _collect_sorted_spans() -> Column:
    kind_rank = array_position(lit(list(SPAN_KINDS)), col("kind"))
    sorted_spans = sort_array(collect_set(struct("start", kind_rank, "end", "kind")))
    return transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _build_entity_contexts(
    entity_docs: DataFrame, settings: DisclosureSettings
) -> DataFrame:
    """Return each distinct ``text`` with ``entities`` to test, plus its digest (``wording``) and count (``copies``).

    Entities that occur in too few texts cannot have disclosing terms and are skipped. Entities that occur in exactly
    the same texts have the same disclosing terms, so only one representative is tested. A long list of addresses
    therefore costs no more than a single address.
    """
    text_entities = entity_docs.select("wording", explode("entities").alias("entity"))
    text_entities = text_entities.groupBy("wording", "entity").agg(
        count("*").alias("copies")
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count("*").alias("contexts"),
        bit_xor(xxhash64("wording")).alias("wordings"),
    )
    frequent_entities = entity_stats.filter(col("contexts") >= settings.min_contexts)
    representatives = (
        frequent_entities.groupBy("wordings", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("wordings")
    )
    entities_by_text = (
        text_entities.join(broadcast_if_small(materialize(representatives)), "entity")
        .groupBy("wording", "copies")
        .agg(collect_list(struct("entity", "with_entity")).alias("entities"))
    )
    texts = entity_docs.select("wording", "text").join(
        broadcast_if_small(materialize(entities_by_text)), "wording"
    )
    return texts.dropDuplicates(["wording"])


def _find_disclosing_pairs(
    cooccurrences: DataFrame,
    frequencies: DataFrame,
    corpus_size: int,
    settings: DisclosureSettings,
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that reach the disclosure threshold."""
    pair_counts = cooccurrences.groupBy("entity", "with_entity", "term").agg(
        F.sum("copies").alias("together"), count("*").alias("contexts")
    )
    term_counts = frequencies.groupBy("term").agg(F.sum("documents").alias("with_term"))
    pair_stats = pair_counts.filter(col("contexts") >= settings.min_contexts).join(
        term_counts, "term"
    )
    information_content = log(corpus_size / col("with_entity"))
    pmi = information_content + log(col("together") / col("with_term"))
    return pair_stats.filter(
        try_divide(pmi, information_content) >= settings.max_disclosure
    ).select("entity", "term")


def _extract_evidence(
    settings: DisclosureSettings, batches: Batches
) -> Iterator[Columns]:
    for input_batch in batches:
        frequencies = []
        for batch in split_batches([input_batch], "text"):
            keys, texts, identifier_lists = (
                batch["key"].to_pylist(),
                batch["text"].to_pylist(),
                find_identifiers(batch["text"]),
            )
            frequencies.append(_HashedTerms(texts, settings).frequencies())
            mentions = (
                (key, kind, start, end)
                for key, identifiers in zip(keys, identifier_lists)
                for kind, start, end, _ in identifiers
            )
            for rows in batched(mentions, _ROWS_PER_BATCH):
                yield pa.nulls(len(rows)), rows, pa.nulls(len(rows))
            entity_docs = (
                (
                    key,
                    xxh128_digest(text.encode()),
                    sorted(set(map(_hash_entity, identifiers))),
                    text,
                )
                for key, text, identifiers in zip(keys, texts, identifier_lists)
                if identifiers
            )
            for rows in batched(entity_docs, _ROWS_PER_BATCH):
                yield pa.nulls(len(rows)), pa.nulls(len(rows)), rows
        for term_counts in preaggregate_counts(frequencies, ["term"]):
            rows = term_counts.rename_columns({"count": "documents"}).to_struct_array()
            yield rows, pa.nulls(len(rows)), pa.nulls(len(rows))


def _extract_terms(settings: DisclosureSettings, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        terms = _HashedTerms(batch["text"].to_pylist(), settings)
        distinct_terms = [terms.distinct(row) for row in range(len(batch))]
        yield batch["wording"], batch["copies"], batch["entities"], distinct_terms


def _find_word_spans(
    settings: DisclosureSettings, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        terms, identifier_lists = _HashedTerms(
            batch["text"].to_pylist(), settings
        ), find_identifiers(batch["text"])
        spans = [
            terms.spans(row, batch["terms"][row].values.to_numpy(), identifiers)
            for row, identifiers in enumerate(identifier_lists)
        ]
        yield batch["wording"], spans


class _HashedTerms:
    """Hashes of the words and stems in a batch of texts. A word too short to generalise is its own stem."""

    def __init__(self, texts: list[str], settings: DisclosureSettings):
        self._words = words = TokenizedTexts.of(texts)
        self._hashes = words.hashes()
        stem_ends = np.minimum(words.starts + settings.stem_chars, words.ends)
        self._stems = np.where(
            stem_ends < words.ends,
            ~hash_ranges(words.codes, words.starts, stem_ends),
            self._hashes,
        )

    def frequencies(self) -> pa.Table:
        """Return the document frequency (``count``) of each word and stem."""
        text_terms = pa.table(
            {
                "text": np.tile(self._words.owners(), 2),
                "term": np.concatenate([self._hashes, self._stems]),
            }
        )
        term_counts = text_terms.group_by("term", use_threads=False).aggregate(
            [("text", "count_distinct")]
        )
        return term_counts.rename_columns({"text_count_distinct": "count"})

    def distinct(self, row: int) -> np.ndarray:
        """Return the distinct word and stem hashes of one text."""
        word_slice = slice(*self._words.offsets[row : row + 2])
        return np.union1d(self._hashes[word_slice], self._stems[word_slice])

    def spans(
        self, row: int, disclosing_terms: np.ndarray, identifiers: list[Identifier]
    ) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each disclosing word in one text that does not overlap an identifier."""
        word_slice = slice(*self._words.offsets[row : row + 2])
        starts, ends = (
            bounds[word_slice] - self._words.text_starts[row]
            for bounds in (self._words.starts, self._words.ends)
        )
        outside_identifier = np.ones(len(starts), bool)
        for identifier in identifiers:
            outside_identifier[
                np.searchsorted(ends, identifier.start, "right") : np.searchsorted(
                    starts, identifier.end
                )
            ] = False
        redact_mask = outside_identifier & np.isin(
            self._hashes[word_slice], disclosing_terms
        )
        kinds = np.where(
            np.isin(self._stems[word_slice][redact_mask], disclosing_terms),
            REMOVED,
            GENERALISED,
        )
        return list(
            zip(
                kinds.tolist(), starts[redact_mask].tolist(), ends[redact_mask].tolist()
            )
        )


def _hash_entity(identifier: Identifier) -> int:
    return _hash(f"{identifier.kind}:{identifier.value}".encode())


def _hash(content: bytes) -> int:
    return int.from_bytes(xxh64_digest(content), signed=True)


def _redact_spans(text: str, spans: list[dict], stem_chars: int) -> str:
    parts, cursor = [], 0
    for span in spans:
        start, kind = span["start"], span["kind"]
        if start >= cursor:
            parts += text[cursor:start], (
                f"{text[start : start + stem_chars]}*"
                if kind == GENERALISED
                else f"[{kind}]"
            )
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
