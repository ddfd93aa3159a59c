"""Exact removal of repeated byte strings by prefix-free parsing.

A byte is removed when a string of 50 bytes that covers it also starts in an earlier document. Sorting
all suffixes of a corpus would show this, but most of a repetitive corpus is the same text again, and most of the
rest occurs once. As in prefix-free parsing (Boucher et al., 2019), a rolling hash picks trigger
positions that depend on the text alone, so equal texts are cut into equal phrases:

1. Every 50-byte string has a trigger, the least hash among its first positions. The strings with the same trigger
   position form a phrase. Phrases whose trigger text occurs in one document only cannot repeat; they go first.
2. The others meet by trigger text. Equal phrases become one entry of a dictionary. The suffixes of its
   entries are sorted, each entry carrying enough of the text that follows it. This is the
   order of the corpus to a depth of 50 bytes, so equal strings are neighbours.
3. The parse, which knows the documents of each phrase, turns the first document of every string back into byte spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comunalytics.llm.common import table
from comunalytics.operators.common import materialize

#: Length of the strings that may occur once only.
LENGTH = 50
#: Positions of a string that may be its trigger, and the bytes from the last of them to the string's end.
CHOICES = 25
TRIGGER = LENGTH - CHOICES + 1
#: Bytes of a string beside its trigger text.
REST = LENGTH - TRIGGER
#: String starts parsed at once.
PIECE = 1 << 20

#: Where groups of eight bytes begin that cover the trigger text.
_PARTS = (0, 8, 16, TRIGGER - 8)
#: Low bits of the trigger hash left out while phrases are only counted; a few phrases too many go on to be compared.
_ROUGH = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 24) - 1)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number; zeros follow the end."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for k in (1, 2, 4):
        x = (x[:-k] << np.uint64(8 * k)) | x[k:]
    return x


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def _trigger_hash(parts: list[np.ndarray]) -> np.ndarray:
    """A number for the trigger text, given as the eight bytes from each of ``_PARTS``."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = _mixed(total + part)
    return total.view(np.int64)


class Phrases(NamedTuple):
    """Start of the first string of each phrase, number of strings, distance to the trigger, hash of the trigger text."""

    start: np.ndarray
    count: np.ndarray
    before: np.ndarray
    trigger: np.ndarray


def parse(data: np.ndarray, ends: np.ndarray) -> Phrases:
    """Phrases of a short piece of text in which documents end at ``ends``; no string crosses an end."""
    eights = _eights(data)
    least = (_mixed(eights) & ~_PLACE) | np.arange(len(eights), dtype=np.uint64)
    for k in (1, 2, 4, 8, 9):
        least = np.minimum(least[:-k], least[k:])
    chosen = (least & _PLACE).astype(np.int64)
    starts = np.ones(len(data), bool)
    for end in ends:
        starts[max(0, end - LENGTH + 1):end] = False
    starts = np.flatnonzero(starts)
    chosen = chosen[starts]
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    at = chosen[first]
    return Phrases(starts[first], np.diff(first, append=len(chosen)), at - starts[first], _trigger_hash([eights[at + k] for k in _PARTS]))


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of short documents, and long ones in overlapping parts: bytes, row and offset of each part, ends in the bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        size = offsets[row + 1] - offsets[row]
        if size > PIECE:
            for at in range(0, size - LENGTH + 1, PIECE):
                part = data[offsets[row] + at:min(offsets[row + 1], offsets[row] + at + PIECE + LENGTH - 1)]
                yield part, np.array([row]), np.array([at]), np.array([len(part)])
            row += 1
            continue
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        yield data[offsets[row]:offsets[last]], np.arange(row, last), np.zeros(last - row, np.int64), offsets[row + 1:last + 1] - offsets[row]
        row = last


def _pack(start: np.ndarray, count: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (start << 10) | (count << 5) | before


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 10, (place >> 5) & 31, place & 31


def _parse_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, versions = batch["doc"].to_numpy(), batch["version"].to_numpy()
        for data, rows, offsets, ends in _pieces(batch["text"]):
            found = parse(data, ends)
            if len(found.start):
                part = np.searchsorted(ends, found.start, "right")
                start = found.start - np.concatenate([[0], ends[:-1]])[part] + offsets[part]
                yield pa.RecordBatch.from_pydict({"trigger": found.trigger >> _ROUGH, "doc": docs[rows][part], "version": versions[rows][part],
                                                  "place": _pack(start, found.count, found.before)})


def _cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each listed phrase without its trigger text, which all phrases that it will meet share."""
    for batch in batches:
        for row in range(batch.num_rows):
            data = np.frombuffer(batch["text"][row].as_buffer(), np.uint8)
            places = batch["places"][row].values.to_numpy()
            for at in range(0, len(places), PIECE // LENGTH):
                place = places[at:at + PIECE // LENGTH]
                start, count, before = _unpack(place)
                shared = data[(start + before)[:, None] + np.arange(TRIGGER)]
                trigger = _trigger_hash([np.ascontiguousarray(shared[:, k:k + 8]).view(">u8").ravel().astype(np.uint64) for k in _PARTS])
                size = count + REST - 1
                ends = np.cumsum(size)
                k = np.arange(ends[-1]) - np.repeat(ends - size, size)
                text = data[np.repeat(start, size) + k + np.where(k >= np.repeat(before, size), TRIGGER, 0)]
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger), pa.array(np.full(len(place), batch["doc"][row].as_py())),
                     pa.array(np.full(len(place), batch["version"][row].as_py())), pa.array(place),
                     pa.Array.from_buffers(pa.binary(), len(place), [None, pa.py_buffer(offsets), pa.py_buffer(text)])],
                    ["trigger", "doc", "version", "place", "phrase"])


def first_documents(trigger: np.ndarray, count: np.ndarray, before: np.ndarray, doc: np.ndarray, offsets: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The first document of each string of each dictionary entry, in the order of entries and strings.

    ``doc`` is the first document of the whole entry. Suffixes are sorted by trigger, distance to it and the other bytes.
    """
    entry = np.repeat(np.arange(len(count)), count)
    k = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[entry] + k
    eights = _eights(text)
    keys = [eights[at + 16], eights[at + 8], eights[at], before[entry] - k, trigger[entry]]
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    runs = np.flatnonzero(new)
    least = np.minimum.reduceat(doc[entry][order], runs) if len(runs) else np.zeros(0, np.int64)
    out = np.zeros(len(order), np.int64)
    out[order] = np.repeat(least, np.diff(runs, append=len(order)))
    return out


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of bytes whose strings an earlier document has, as start and 7 bits of length. Phrases come by trigger, then document.

    Only the dictionary of the last trigger is held from one batch to the next.
    """
    kept = None
    for batch in batches:
        trigger, doc, version, place = (batch[c].to_numpy() for c in ("trigger", "doc", "version", "place"))
        phrases = batch["phrase"] if kept is None else pa.concat_arrays([kept[3], batch["phrase"]])
        all_triggers, all_docs, shapes = trigger, doc, place & 1023
        if kept is not None:
            all_triggers, all_docs, shapes = (np.concatenate([a, b]) for a, b in zip(kept[:3], (trigger, doc, shapes)))
        # equal phrases of one trigger follow the first of them, which has the smallest document
        entries, of = {}, np.zeros(len(all_docs), np.int64)
        for row, key in enumerate(zip(all_triggers.tolist(), shapes.tolist(), phrases.to_pylist())):
            of[row] = entries.setdefault(key, row)
        rows, of = np.unique(of, return_inverse=True)
        dictionary = phrases.take(pa.array(rows))
        offsets = np.frombuffer(dictionary.buffers()[1], np.int32, len(rows) + 1)
        text = np.frombuffer(dictionary.buffers()[2], np.uint8)
        count, before = shapes[rows] >> 5, shapes[rows] & 31
        first = first_documents(all_triggers[rows], count, before, all_docs[rows], offsets, text)

        of = of[len(all_docs) - len(doc):]
        start, size, _ = _unpack(place)
        occurrence = np.repeat(np.arange(len(doc)), size)
        k = np.arange(len(occurrence)) - np.repeat(np.cumsum(size) - size, size)
        repeats = first[(np.cumsum(count) - count)[of][occurrence] + k] < doc[occurrence]
        begins = repeats & ~np.concatenate([[False], repeats[:-1] & (k[1:] > 0)])
        ends = repeats & ~np.concatenate([repeats[1:] & (k[1:] > 0), [False]])
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        who = occurrence[begins]
        span = ((start[who] + k[begins]) << 7) | (k[ends] - k[begins] + LENGTH)
        yield pa.RecordBatch.from_pydict({"doc": doc[who], "version": version[who], "span": span})

        last = np.flatnonzero(all_triggers[rows] == trigger[-1])
        kept = (all_triggers[rows][last], all_docs[rows][last], shapes[rows][last], dictionary.take(pa.array(last)))


def _remove(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each document and join what lies between them."""
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            data, merged = memoryview(text.as_buffer()), []
            for span in np.sort(spans.values.to_numpy()).tolist() if spans.is_valid else ():
                start, end = span >> 7, (span >> 7) + (span & 127)
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(t.as_buffer()) for t in batch["text"]], pa.int64()),
                                          pa.array(removed, schema.field("removed").type), pa.array(kept, pa.binary())], schema=schema)


def remove_repeated_strings(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that a 50-byte string covers which also starts in a document with a smaller id.

    Texts are compared as UTF-8 bytes, as they were given, not as they are after removals; strings do not cross documents.

    Returns a row for each input row: ``doc_id, n_bytes, removed, kept``. ``removed`` lists the removed spans as byte offsets, in
    order and with gaps between them; ``kept`` is the rest of the text, as bytes since a span may
    cut a character. Null texts are empty. Rows that share an id do not count as earlier than each other; rows without
    an id come after all others. Texts under 50 bytes stay whole. Other columns are ignored.
    """
    binary = F.coalesce(F.col(text), F.lit("")).cast("binary")
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))
    # rows that share an id are told apart by their text; where none do, a constant keeps the shuffles small
    ids_repeat = not documents.groupBy(order).count().where("count > 1").isEmpty()
    rows = documents.select(F.col(doc_id).alias("doc_id"), order.alias("doc"), (F.crc32(binary) if ids_repeat else F.lit(0).cast("long")).alias("version"),
                            binary.alias("text"))
    parsed = rows.mapInArrow(_parse_documents, "trigger long, doc long, version long, place long")
    same = Window.partitionBy("trigger")
    shared = parsed.withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)}).where("low < high")
    listed = materialize(shared.groupBy("doc", "version").agg(F.collect_list("place").alias("places")))
    # both joins read the same shuffled texts
    cut = rows.join(listed, ["doc", "version"]).mapInArrow(_cut_phrases, "trigger long, doc long, version long, place long, phrase binary")
    spans = cut.repartition("trigger").sortWithinPartitions("trigger", "doc").mapInArrow(_find_repeats, "doc long, version long, span long")
    spans = spans.groupBy("doc", "version").agg(F.collect_list("span").alias("spans"))
    joined = rows.join(spans, ["doc", "version"], "left").select("doc_id", "text", "spans")
    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
    return joined.mapInArrow(lambda batches: _remove(batches, fields), f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the bytes removed as repeats of earlier ones, and a digest of what is left."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_strings(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
