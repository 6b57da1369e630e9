"""Removal of passages that also stand earlier in the corpus, exact to the byte.

A byte goes if it lies in a string of :data:`SPAN` bytes that also starts earlier: in a document
with a smaller id, or further up in the same one. Every such string is found.

The suffixes to compare are dealt to tasks by content. In each string of SPAN bytes, the run of
GRAM bytes with the least hash is its anchor, so equal strings have equal anchors. Neighbouring
strings with one anchor form a piece of text. Pieces whose anchor occurs once cannot repeat
anything and stay out. Equal pieces are reduced to the earliest. What is left, the places where
texts part, goes through suffix arrays built by the difference-cover method, where equal strings
stand side by side. An anchor that stands in very many different pieces (the end of a line
that thousands of documents share) is not given to one task; its strings are grouped by their
bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilytics.llm.storage import Intermediates, stored
from mobilytics.llm.suffixes import suffix_array
from mobilytics.llm.text import BYTE_CODES, TextBlock, map_texts, span_hashes, tidy, window_hashes

SPAN = 100
GRAM = 24
#: Different pieces with one anchor from which they are grouped by Spark rather than sorted in a task.
MANY_PIECES = 2000
PIECES_AT_ONCE = 1000

PLACE = ["id", "mark", "at"]
SPANS = "id long, mark long, start long, `end` long"


def _pieces(texts: list[bytes]) -> tuple[TextBlock, np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: text, anchor's hash, first byte and end."""
    block = TextBlock(texts)
    codes = BYTE_CODES[block.data]
    grams = window_hashes(codes, GRAM)
    window = SPAN - GRAM + 1
    if len(grams) < window:
        none = np.zeros(0, np.int64)
        return block, codes, none, none.astype(np.uint64), none, none
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)  # the first of equal hashes wins
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.maximum(block.ends - block.starts - SPAN + 1, 0)  # strings in each text
    owner = np.repeat(np.arange(len(texts)), room)
    first = np.repeat(block.starts - np.cumsum(room) + room, room) + np.arange(room.sum())
    at = anchor[first]
    cut = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
    last = np.append(cut[1:], len(at))[: len(cut)] - 1
    return block, codes, owner[cut], grams[at[cut]], first[cut], first[last] + SPAN


def _anchors(documents: DataFrame) -> DataFrame:
    """Every anchor of every document."""

    def run(texts: list[bytes], rest: pa.RecordBatch) -> pa.RecordBatch:
        _, _, owner, anchors, _, _ = _pieces(texts)
        return pa.RecordBatch.from_arrays([rest.column(0).take(pa.array(owner)), pa.array(anchors.view(np.int64))], ["id", "anchor"])

    return map_texts(documents, "text", ["id"], "id long, anchor long", run)


def _shared_pieces(documents: DataFrame) -> DataFrame:
    """The pieces of ``documents (id, mark, text, anchors)`` whose anchor is listed."""

    def run(texts: list[bytes], rest: pa.RecordBatch) -> pa.RecordBatch:
        block, codes, owner, anchors, starts, ends = _pieces(texts)
        lists = rest.column(2)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        keep = np.concatenate([np.isin(anchors[bounds[k] : bounds[k + 1]], lists[k].values.to_numpy().view(np.uint64)) for k in range(len(texts))])
        owner, anchors, starts, ends = owner[keep], anchors[keep], starts[keep], ends[keep]
        return pa.RecordBatch.from_arrays(
            [
                rest.column(0).take(pa.array(owner)), rest.column(1).take(pa.array(owner)), pa.array(starts - block.starts[owner]), pa.array(anchors.view(np.int64)),
                pa.array(span_hashes(codes, starts, ends).view(np.int64)), pa.array(ends - starts),
            ],
            [*PLACE, "anchor", "content", "size"],
        )

    return map_texts(documents, "text", ["id", "mark", "anchors"], "id long, mark long, at long, anchor long, content long, size long", run)


def _later_strings(rows: pa.Table) -> pa.RecordBatch:
    """Spans of the strings in ``rows`` of pieces that also start in an earlier piece."""
    places = [rows.column(c).to_numpy() for c in PLACE]
    pieces = rows.column("piece").to_pylist()
    size = np.array([len(p) for p in pieces])
    begin = np.cumsum(size + 1) - size - 1
    data = np.frombuffer(b"\n".join(pieces) + b"\n", np.uint8)
    symbols = data.astype(np.int64) + len(pieces) + 1
    symbols[begin + size] = np.arange(1, len(pieces) + 1)  # no suffix matches beyond its piece
    piece = np.repeat(np.arange(len(pieces)), size + 1)
    whole = np.arange(len(data)) + SPAN <= (begin + size)[piece]

    suffixes = suffix_array(symbols)
    suffixes = suffixes[whole[suffixes]]
    strings = np.lib.stride_tricks.sliding_window_view(data, SPAN)
    new = np.ones(len(suffixes), bool)
    for k in range(1, len(suffixes), 1 << 17):
        pair = suffixes[k - 1 : k + (1 << 17)]
        new[k : k + (1 << 17)] = (strings[pair[1:]] != strings[pair[:-1]]).any(axis=1)
    rank = np.empty(len(pieces), np.int64)
    order = np.lexsort(places[::-1])
    differs = np.concatenate([[False], np.any([p[order][1:] != p[order][:-1] for p in places], axis=0)])
    rank[order] = np.cumsum(differs)  # repeated rows stand at the same place
    ranks = rank[piece[suffixes]]
    earliest = np.minimum.reduceat(ranks, np.flatnonzero(new)) if len(ranks) else ranks
    later = np.sort(suffixes[ranks > earliest[np.cumsum(new) - 1]])
    cut = np.flatnonzero(np.concatenate([[True], later[1:] != later[:-1] + 1])) if len(later) else np.zeros(0, np.int64)
    last = later[np.append(cut[1:], len(later))[: len(cut)] - 1]
    first = later[cut]
    own = piece[first]
    start = places[2][own] - begin[own]
    return pa.RecordBatch.from_arrays([pa.array(places[0][own]), pa.array(places[1][own]), pa.array(start + first), pa.array(start + last + SPAN)], ["id", "mark", "start", "end"])


def _sorted_by_suffix(pieces: DataFrame) -> DataFrame:
    """Repeated strings among pieces with equal anchors, by suffix arrays over whole groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, PIECES_AT_ONCE):
                rows = pa.Table.from_batches([batch.slice(at, PIECES_AT_ONCE)])
                held = pa.concat_tables([held, rows]) if held is not None else rows
                anchors = held.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if cut:
                    yield _later_strings(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None:
            yield _later_strings(held)

    return pieces.select("anchor", *PLACE, "piece").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(tidy(run), SPANS)


def _grouped_by_string(pieces: DataFrame) -> DataFrame:
    """Repeated strings among pieces, each string a row of its own."""
    strings = pieces.select("id", "mark", F.posexplode(F.transform(F.sequence(F.lit(1), F.octet_length("piece") - SPAN + 1), lambda k: F.substring("piece", k, F.lit(SPAN)))).alias("k", "string"), "at")
    strings = strings.select("string", "id", "mark", (F.col("at") + F.col("k")).alias("at"))
    first = strings.groupBy("string").agg(F.min(F.struct(*PLACE)).alias("first"))
    return strings.join(first, "string").where(F.struct(*PLACE) > F.col("first")).select("id", "mark", F.col("at").alias("start"), (F.col("at") + SPAN).alias("end"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``(id, mark, start, end)`` of repeated strings in ``documents (id, mark, text)``; they may overlap.

    Only the result stays stored. Each intermediate table goes once the next ones are written, so that
    the disk never holds those of all steps.
    """
    listed, compared = Intermediates(), Intermediates()
    anchors = listed.stored(_anchors(documents))
    repeated = listed.stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"))  # stored, so that Spark may split a hot anchor in the join
    wanted = anchors.join(repeated, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    pieces = compared.stored(_shared_pieces(documents.join(wanted, "id")))
    listed.remove()

    earliest = compared.stored(pieces.groupBy("anchor", "content").agg(F.min(F.struct(*PLACE, "size")).alias("first")))
    copies = pieces.join(earliest, ["anchor", "content"]).where(F.struct(*PLACE) > F.struct(*(f"first.{c}" for c in PLACE)))
    copies = copies.select("id", "mark", F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))

    contexts = earliest.groupBy("anchor").agg(F.count("*").alias("contexts")).where("contexts > 1")
    places = earliest.join(contexts, "anchor").select("first.*", "anchor", "contexts")
    places = places.groupBy("id", "mark").agg(F.collect_list(F.struct("at", "size", "anchor", "contexts")).alias("places"))
    texts = documents.select("id", "mark", F.col("text").cast("binary").alias("raw"))
    parting = texts.join(places, ["id", "mark"]).select("id", "mark", "raw", F.explode("places").alias("place"))
    piece = F.substring("raw", F.col("place.at").cast("int") + 1, F.col("place.size").cast("int"))
    parting = compared.stored(parting.select("id", "mark", "place.at", "place.anchor", "place.contexts", piece.alias("piece")))
    spans = stored(copies.unionByName(_sorted_by_suffix(parting.where(F.col("contexts") <= MANY_PIECES))).unionByName(_grouped_by_string(parting.where(F.col("contexts") > MANY_PIECES))))
    compared.remove()
    return spans


_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("spans", T.ArrayType(_SPAN))]))
def _without(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text's bytes outside the given spans, and the maximal runs taken out."""
    kept, spans = [], []
    for raw, first, last in zip(text.cast(pa.large_binary()), starts, ends):
        raw = raw.as_py()
        if first.as_py() is None:
            kept.append(raw)
            spans.append([])
            continue
        edge = np.zeros(len(raw) + 1, np.int64)
        np.add.at(edge, first.values.to_numpy(), 1)
        np.add.at(edge, last.values.to_numpy(), -1)
        gone = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
        turns = np.flatnonzero(gone[1:] != gone[:-1])
        kept.append(np.frombuffer(raw, np.uint8)[~gone[1:-1]].tobytes())
        spans.append([{"start": a, "end": b} for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())])
    parts = [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
    return pa.StructArray.from_arrays(parts, ["kept", "spans"])


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows as ``row`` (the input's columns), ``kept`` (the bytes that stay) and ``spans`` taken out.

    A null text is empty. Documents without an id come before all others. Rows with equal id and text
    are one document and get the same result; different texts with one id are ordered by their hash.
    """
    text = F.coalesce(documents[text_col].cast("string"), F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(documents[id_col].cast("long"), F.lit(-(1 << 63))).alias("id"), text.alias("text")).withColumn("mark", F.xxhash64("text"))
    spans = repeated_spans(rows.select("id", "mark", "text")).groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))  # the row has the text; it need not move twice
    found = rows.drop("text").join(spans, ["id", "mark"], "left").select("row", _without(text, "starts", "ends").alias("found"))
    return found.select("row", "found.kept", "found.spans")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages that stand earlier, and a checksum of the rest."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return found.select("row.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
