"""Removal of repeated and near-repeated lines by an exact set-similarity join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwatch.llm.scratch import shuffle_files_removed
from leakwatch.llm.tokens import runs_of

# Counts of words are kept by the hash of the word, in so many counters.
_COUNTERS = 1 << 18
_TOKEN_BITS = 50
_RUN_BYTES = 1_000_000
_BITMAP_BITS = 1 << 23
_LINE_STEP = 7919
# Longer posting lists are compared in parts of about so many lines; their lengths are counted in so many counters.
_LIST_ROWS = 500_000
_LIST_COUNTERS = 1 << 16
_WORDS = r"[\x20\x09-\x0D]+"
# What the filters need to know of a line, in one column: columns cost more than bytes on the way to Python.
_ABOUT = np.dtype([("low", "<u8"), ("high", "<u8"), ("doc", "<i8"), ("line", "<i4"), ("size", "<i4")])
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = 0x100000001B3


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_GAPS = np.isin(np.arange(256), [32, *range(9, 14)])
_CODES = np.where(_GAPS, np.uint64(0), _mix(np.arange(1, 257, dtype=np.uint64)))


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash factor and of its inverse modulo 2 ** 64."""
    return tuple(np.cumprod(np.full(length, x, np.uint64)) for x in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


_WEIGHTS = _powers(_RUN_BYTES + (1 << 16))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the first byte's place of every word in ``data`` (bytes)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _GAPS[data], [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    # Weighted by place in ``data``, then by the inverse at the word's start: equal words hash alike anywhere.
    weights, inverses = _WEIGHTS if len(data) <= len(_WEIGHTS[0]) else _powers(len(data))
    sums = np.add.reduceat(_CODES[data] * weights[:len(data)], starts) * inverses[starts]
    return _mix(sums + (ends - starts).astype(np.uint64)), starts


def _runs(batch: pa.RecordBatch):
    """(doc_ids, text bytes with a line feed after each, first byte of each text) of some rows."""
    for run in runs_of(batch):
        yield from _joined(run)


def _joined(batch: pa.RecordBatch):
    ids, texts, start = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), 0
    held, size = [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= _RUN_BYTES or i + 1 == len(texts):
            lengths = np.fromiter(map(len, held), np.int64, len(held)) + 1
            yield ids[start:i + 1], np.frombuffer(b"\n".join(held) + b"\n", np.uint8), np.cumsum(lengths) - lengths
            held, size, start = [], 0, i + 1


def _packed(low: np.ndarray, high: np.ndarray, doc: np.ndarray, line: np.ndarray, size: np.ndarray) -> pa.Array:
    about = np.empty(len(low), _ABOUT)
    for name, values in zip(_ABOUT.names, (low, high, doc, line, size)):
        about[name] = values
    ends = np.arange(len(low) + 1, dtype=np.int32) * _ABOUT.itemsize
    return pa.Array.from_buffers(pa.binary(), len(low), [None, pa.py_buffer(ends), pa.py_buffer(about)])


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([
        np.frombuffer(chunk.buffers()[2], _ABOUT, len(chunk), int(np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset]))
        for chunk in column.chunks if len(chunk)])


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each counter occur in all documents; its size is fixed."""
    def counted(batches):
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for _, data, _ in _runs(batch):
                counts += np.bincount((word_hashes(data)[0] & np.uint64(_COUNTERS - 1)).astype(np.int64),
                                      minlength=_COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    found = docs.mapInArrow(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_COUNTERS, np.int64)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    return counts


def _line_sets(docs: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """Each line's word set: hash, what the filters need (about) and prefix, the rarest words first.

    Sorted by rarity, two sets of the wanted similarity share a word among
    the first ``n - ceil(similarity * n) + 1`` of each.
    """
    rarity = np.empty(_COUNTERS, np.uint64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(_COUNTERS, dtype=np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def cut(batches):
        rarity = shared.value
        for batch in batches:
            for ids, data, texts in _runs(batch):
                hashes, at = word_hashes(data)
                if not len(at):
                    continue
                breaks = np.flatnonzero(data == 10)
                line = np.cumsum(data == 10, dtype=np.int32)[at]
                tokens = (rarity[(hashes & np.uint64(_COUNTERS - 1)).astype(np.int64)] << np.uint64(32)) \
                    | (hashes >> np.uint64(32))
                # One sort by line and rarity; lines are numbered in runs that leave room for the word.
                order = np.lexsort((tokens, line)) if line[-1] >> (64 - _TOKEN_BITS) else None
                if order is None:
                    both = np.unique((line.astype(np.uint64) << np.uint64(_TOKEN_BITS)) | tokens)
                    line = (both >> np.uint64(_TOKEN_BITS)).astype(np.int64)
                    tokens = both & np.uint64((1 << _TOKEN_BITS) - 1)
                else:
                    line, tokens = line[order], tokens[order]
                    new = np.append(True, (np.diff(line) != 0) | (tokens[1:] != tokens[:-1]))
                    line, tokens = line[new], tokens[new]
                heads = np.flatnonzero(np.append(True, np.diff(line) != 0))
                sizes = np.diff(np.append(heads, len(line)))
                mixed = _mix(tokens)
                # Which of 128 counters of the set's words are odd: as many as two sets differ in, at most.
                flag, upper = np.uint64(1) << (mixed & np.uint64(63)), (mixed >> np.uint64(6) & np.uint64(1)).astype(bool)
                odd = [np.bitwise_xor.reduceat(np.where(half, flag, np.uint64(0)), heads) for half in (~upper, upper)]
                whole = np.add.reduceat(_mix(mixed + np.uint64(1)), heads)
                prefix = np.where(sizes < np.ceil(similarity / (1 - similarity) - 1e-9), 0,
                                  sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1)
                ends = np.cumsum(prefix)
                taken = np.repeat(heads - (ends - prefix), prefix) + np.arange(int(ends[-1]))
                doc = np.searchsorted(texts, np.append(0, breaks[:-1] + 1)[line[heads]], "right") - 1
                first_line = np.searchsorted(breaks, texts)
                doc_ids, line = np.array(ids, np.int64)[doc], (line[heads] - first_line[doc]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(whole.view(np.int64)), pa.array(doc_ids), pa.array(line), _packed(*odd, doc_ids, line, sizes),
                    pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32),
                                             (tokens[taken] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)),
                ], ["words", "doc_id", "line", "about", "prefix"])

    return docs.mapInArrow(cut, "words long, doc_id long, line int, about binary, prefix array<int>")


def _roles(probe: str, early: str, seen: str):
    """One number for three conditions on a posting; see ``_candidates``."""
    return F.expr(f"cast(int({probe}) + 2 * int({early}) + 4 * int({seen}) as int)").alias("roles")


def _candidates(postings: DataFrame, similarity: float, skip: int, width: int) -> DataFrame:
    """Earlier lines that each line may match, ``width`` in each posting list after the first ``skip``.

    ``postings`` holds word, place, about and roles: whether the line is a
    probe, is tried by the probes (early), and whether the list was tried
    before (seen); only then are the first ``skip`` left out. A list is cut
    into classes of size, and a line meets only its own class and the two
    beside it, since no other size can be similar enough. Within a class the
    earliest lines come first, and a line that has its share leaves the list,
    so lists of many near copies take time in proportion to their length.
    ``word`` names the list if it has further lines to try, else it is null.
    """
    share = similarity / (1 + similarity)
    # A little wider than the widest gap between similar sizes, so rounding never puts these two classes apart.
    class_width = -np.log(similarity) * (1 + 1e-9)

    def matched(batches):
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        word, place, roles = (table.column(c).to_numpy() for c in ("word", "place", "roles"))
        order = np.argsort(word)  # most words occur in one line only
        heads = np.append(True, np.diff(word[order]) != 0)
        shared = ~(heads & np.append(heads[1:], True))
        if not shared.any():
            return
        lists, order = np.cumsum(heads)[shared], order[shared]
        about = _unpacked(table.column("about"))[order]
        by_line = np.lexsort((about["line"], about["doc"]))
        lines = about[["doc", "line"]][by_line]
        rank = np.empty(len(order), np.int64)
        rank[by_line] = np.cumsum(np.append(False, lines[1:] != lines[:-1]))
        classes = np.floor(np.log(about["size"]) / class_width).astype(np.int64) + 1
        first = (lists * (int(classes.max()) + 2) + classes) * len(order)
        by_list = np.argsort(first + rank)
        order, about, first, rank = order[by_list], about[by_list], first[by_list], rank[by_list]
        word, place, roles = word[order], place[order], roles[order]
        size, low, high = (np.ascontiguousarray(about[c]) for c in ("size", "low", "high"))
        rest = size - place
        tried, probes = np.flatnonzero(roles & 2), np.flatnonzero(roles & 1)
        keys, own, own_rank = (first + rank)[tried], first[probes], rank[probes]
        spans = [(np.searchsorted(keys, own + shift), np.searchsorted(keys, own + shift + own_rank))
                 for shift in (0, -len(order), len(order))]
        untried = sum(end - start for start, end in spans)
        left_out = np.where(roles[probes] & 4, skip, 0)
        found = np.zeros(len(probes), np.int32)
        for start, end in spans:
            untried = untried - (end - start)
            active, step = np.flatnonzero((end > start) & (found < skip + width)), 0
            while len(active):
                a, b = tried[start[active] + step], probes[active]
                both = size[a] + size[b]
                need = np.ceil(share * both - 1e-9)
                near = np.flatnonzero(np.minimum(rest[a], rest[b]) >= need)
                hit, a, b = active[near], a[near], b[near]
                odd = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(high[a] ^ high[b])
                near = odd <= both[near] - 2 * need[near]
                hit, a, b = hit[near], a[near], b[near]
                found[hit] += 1
                step += 1
                out = found[hit] > left_out[hit]
                if out.any():
                    hit, a, b = hit[out], about[a[out]], b[out]
                    more = (found[hit] >= skip + width) & (end[hit] - start[hit] - step + untried[hit] > 0)
                    # Lists in parts carry the word in the upper half of their number.
                    names = word[b] if word.dtype == np.int32 else (word[b] >> 32).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.ascontiguousarray(x)) for x in (
                            about["doc"][b], about["line"][b], a["doc"], a["line"])), pa.array(names, mask=~more)],
                        ["doc_id", "line", "early_doc", "early_line", "word"])
                active = active[(end[active] - start[active] > step) & (found[active] < skip + width)]

    return postings.mapInArrow(matched, "doc_id long, line int, early_doc long, early_line int, word int")


def _list_parts(postings: DataFrame, name: str) -> DataFrame:
    """Into how many parts the lists of each counter go, for those of more than one."""
    return postings.groupBy(F.col("word").bitwiseAND(F.lit(_LIST_COUNTERS - 1)).alias("counter")).count() \
        .where(F.col("count") > _LIST_ROWS).select("counter", F.ceil(F.col("count") / _LIST_ROWS).cast("int").alias(name))


def _in_parts(postings: DataFrame, parts: DataFrame, before: int, tried: int) -> DataFrame:
    """``postings`` with each long list cut up, so that no task has to hold a whole one.

    The lines of a long list are dealt into parts, and its probes into
    groups. Each group meets each of the first ``tried`` parts in a list of
    its own; the first ``before`` of them were tried already. Near copies find
    a match in the first part, so few probes go on to the others.
    """
    groups = F.broadcast(_list_parts(postings.where("probe"), "groups").checkpoint())
    numbered = postings.withColumn("counter", F.col("word").bitwiseAND(F.lit(_LIST_COUNTERS - 1))) \
        .join(F.broadcast(parts), "counter", "left").join(groups, "counter", "left") \
        .fillna(1, ["parts", "groups"]) \
        .withColumn("part", F.expr("cast(pmod(xxhash64(doc_id, line), parts) as int)")) \
        .withColumn("group", F.expr("cast(pmod(xxhash64(line, doc_id), groups) as int)"))

    def lists(rows: DataFrame, part: str, group: str, probe: str, early: str) -> DataFrame:
        return rows.select("about", "place", F.expr(f"shiftleft(cast(word as long), 32) + shiftleft(cast({part} as long), 16) + {group}")
                           .alias("word"), _roles(probe, early, f"parts = 1 or {part} < {before}"))

    long = numbered.where("parts > 1")
    return lists(numbered.where("parts = 1"), "0", "0", "probe", "true") \
        .union(lists(long.where(F.col("part") < tried).withColumn("to", F.explode(F.expr("sequence(0, groups - 1)"))),
                     "part", "to", "false", "true")) \
        .union(lists(long.where("probe").withColumn("to", F.explode(F.expr(f"sequence(0, least(parts, {tried}) - 1)"))),
                     "to", "group", "true", "false"))


def _bitmap(bits: DataFrame) -> np.ndarray:
    """The ``bit`` numbers that occur in ``bits``, in a bitmap of fixed size."""
    marked = bits.groupBy(F.shiftright("bit", 5).alias("at")) \
        .agg(F.expr("bit_or(shiftleft(1L, bit % 32))").alias("bits")).toArrow()
    bitmap = np.zeros(_BITMAP_BITS // 32, np.int64)
    bitmap[marked.column("at").to_numpy()] = marked.column("bits").to_numpy()
    return bitmap.astype(np.uint32).view(np.uint8)


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & (_BITMAP_BITS - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _word_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The set of words, each as a 64-bit hash, of the ``wanted`` lines (doc_id, line) and of a few more.

    Bitmaps of the wanted documents and lines go to each task, so no text is
    shuffled. Different lines may share a bit: a fuller bitmap lets more lines
    through, never fewer.
    """
    doc = F.col("doc_id").bitwiseAND(F.lit(_BITMAP_BITS - 1))
    spot = lambda key: key.bitwiseAND(F.lit(_BITMAP_BITS - 1)).cast("int").alias("bit")
    held = docs.sparkSession.sparkContext.broadcast(
        (_bitmap(wanted.select(spot(doc))), _bitmap(wanted.select(spot(doc * _LINE_STEP + F.col("line"))))))

    def passed(batches):
        of_docs, of_lines = held.value
        for batch in batches:
            batch = batch.filter(pa.array(_marked(of_docs, batch.column("doc_id").to_numpy())))
            ids, numbers, found = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                lines = (text or "").split("\n")
                for at in np.flatnonzero(_marked(of_lines, (doc_id & (_BITMAP_BITS - 1)) * _LINE_STEP
                                                 + np.arange(len(lines)))).tolist():
                    ids.append(doc_id)
                    numbers.append(at)
                    found.append(lines[at])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()),
                                              pa.array(found, pa.string())], ["doc_id", "line", "words"])

    return docs.mapInArrow(passed, "doc_id long, line int, words string").select("doc_id", "line", F.array_distinct(F.expr(
        f"transform(filter(split(words, r'{_WORDS}'), word -> word <> ''), word -> xxhash64(word))")).alias("words"))


def _with_words(firsts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines of ``firsts`` with a ``word`` of ``wanted`` in their prefix, and a few more.

    Of their prefixes only those words stay, with their ``places``, so a line
    takes no part in lists that are done with.
    """
    held = firsts.sparkSession.sparkContext.broadcast(_bitmap(
        wanted.select(F.col("word").bitwiseAND(F.lit(_BITMAP_BITS - 1)).alias("bit"))))

    def passed(batches):
        for batch in batches:
            column = batch.column("prefix")
            ends = np.asarray(column.offsets) - column.offsets[0].as_py()
            words = column.flatten().to_numpy()
            marked = _marked(held.value, words)
            hits = np.append(0, np.cumsum(marked))[ends]
            places = np.arange(len(words), dtype=np.int32) - np.repeat(ends[:-1], np.diff(ends)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(hits.astype(np.int32), pa.array(x[marked])) for x in (words, places)]
            rest = [c for c in batch.schema.names if c != "prefix"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), *lists], [*rest, "prefix", "places"]) \
                .filter(pa.array(hits[1:] > hits[:-1]))

    return firsts.select("doc_id", "line", "about", "prefix").mapInArrow(
        passed, "doc_id long, line int, about binary, prefix array<int>, places array<int>")


def repeated_line_matches(docs: DataFrame, firsts: DataFrame, similarity: float, width: int = 2) -> DataFrame:
    """The lines (doc_id, line) of ``firsts`` whose word set is near that of an earlier one.

    A line is done with its first verified match, so each round tries only a
    few earlier lines of each posting list, and the next round only those lists
    in which a still unmatched line has more to try, with eight times as many.
    Of a long list, each round tries eight times as many parts.
    """
    undecided, skip, matches, before, parts_tried = None, 0, None, 0, 1
    parts = _list_parts(firsts.select(F.explode("prefix").alias("word")), "parts").checkpoint()
    longest = parts.agg(F.max("parts")).first()[0] or 1
    while True:
        rows, placed = firsts.withColumn("probe", F.lit(True)), F.posexplode("prefix").alias("place", "word")
        if undecided is not None:
            probes = undecided.select("doc_id", "line").distinct().withColumn("probe", F.lit(True))
            rows = _with_words(firsts, undecided).join(probes, ["doc_id", "line"], "left").fillna(False, "probe")
            placed = F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("prefix").alias("word")))
        postings = rows.select("doc_id", "line", "about", "probe", placed)
        if longest > 1:
            lists = _in_parts(postings, parts, before, parts_tried)
        else:
            lists = postings.select("about", "place", "word", _roles("probe", "true", "true"))
        tried = _candidates(lists.repartition("word"), similarity, skip, width) \
            .groupBy("doc_id", "line", "early_doc", "early_line").agg(F.collect_set("word").alias("more")).checkpoint()
        wanted = tried.select("doc_id", "line").union(tried.select("early_doc", "early_line")).distinct()
        sets = _word_sets(docs, wanted).checkpoint()
        early = sets.select(F.col("doc_id").alias("early_doc"), F.col("line").alias("early_line"),
                            F.col("words").alias("early_words"))
        shared = F.size(F.array_intersect("words", "early_words"))
        verified = tried.join(sets, ["doc_id", "line"]).join(early, ["early_doc", "early_line"]) \
            .groupBy("doc_id", "line").agg(
                F.max(shared >= similarity * (F.size("words") + F.size("early_words") - shared) - F.lit(1e-9))
                .alias("matched"), F.flatten(F.collect_set("more")).alias("more")).checkpoint()
        new = verified.where("matched").select("doc_id", "line")
        matches = new if matches is None else matches.union(new)
        undecided = verified.where("not matched").select("doc_id", "line", F.explode("more").alias("word"))
        if parts_tried < longest:
            waiting = postings.where("probe").join(
                F.broadcast(parts.where(F.col("parts") > parts_tried)),
                F.col("word").bitwiseAND(F.lit(_LIST_COUNTERS - 1)) == F.col("counter"), "left_semi")
            undecided = undecided.union(waiting.select("doc_id", "line", "word").join(new, ["doc_id", "line"], "left_anti")) \
                .distinct().checkpoint()
        if not undecided.limit(1).count():
            return matches
        skip, width = skip + width, 8 * width
        before, parts_tried = parts_tried, 8 * parts_tried


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every line that an earlier line nearly equals.

    Lines come in the order of doc_id, then of the text. A line goes if the
    Jaccard similarity of its set of words with that of any earlier line is
    at least ``similarity``, whether or not that line stays itself. Lines
    without words stay. The join is exact: counts of all words order each
    set by rarity, and prefix, length, position and signature filters leave
    the pairs whose words are then compared. Equal sets are merged first.

    Returns all columns of ``docs`` with the shortened text and one more,
    ``removed_lines``. Null and empty texts and rows without a doc_id pass
    unchanged. Rows that share a doc_id count as one document: repeated rows
    lose the same lines.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    with shuffle_files_removed(docs.sparkSession):
        firsts = _line_sets(narrow, word_counts(narrow), similarity).groupBy("words") \
            .agg(F.min(F.struct("doc_id", "line", "about", "prefix")).alias("first")) \
            .select("first.*").checkpoint()
        matches = repeated_line_matches(narrow, firsts, similarity)
    kept = firsts.select("doc_id", "line").join(matches, ["doc_id", "line"], "left_anti") \
        .groupBy("doc_id").agg(F.collect_list("line").alias("lines"))

    def rewritten(batches):
        for batch in batches:
            texts, removed = [], []
            for doc_id, text, lines in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "lines"))):
                before = (text or "").split("\n")
                stays = set(lines or ())
                after = before if doc_id is None else [
                    line for i, line in enumerate(before) if i in stays or not line.strip(" \t\n\v\f\r")]
                removed.append(len(before) - len(after))
                texts.append(text if text is None else "\n".join(after))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                ["row", "text", "removed_lines"])

    others = [c for c in docs.columns if c not in ("text", "removed_lines")]
    rows = docs.select(F.struct(*others).alias("row"), F.col("doc_id").cast("long").alias("key"),
                       F.col("text").cast("string").alias("text"))
    kept = kept.withColumnRenamed("doc_id", "kept_doc")
    # The lists are far smaller than the texts, which then need no sorting.
    out = rows.join(kept.hint("shuffle_hash"), rows.key == kept.kept_doc, "left").select("row", "key", "text", "lines")
    kind = out.schema["row"].dataType.simpleString()
    return out.mapInArrow(rewritten, f"row {kind}, text string, removed_lines long") \
        .select(*(F.col("row")[c].alias(c) if c != "text" else F.col("text")
                  for c in docs.columns if c != "removed_lines"), "removed_lines")
