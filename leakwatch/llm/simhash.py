"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leakwatch.llm.components import connected_components
from leakwatch.llm.tokens import runs_of

_SEED = 42
_BYTES = 8
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - width].tolist(), ends[width:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], _SEED)
                           for a, b in zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, _BYTES), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    def hashed(batches):
        for batch in chain.from_iterable(map(runs_of, batches)):
            bits = np.array([fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()],
                            np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(hashed, "doc_id long, fingerprint long")


def _list_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what one posting list links, without all of its pairs.

    For each pair the shared positional bytes are tallied; a pair reaching
    the guaranteed minimum is verified by its differing bits. A fingerprint
    already connected to the current one gets no second link.
    """
    prints = np.sort(prints)
    octets = prints.view(np.uint8).reshape(-1, _BYTES)
    links, pending = [], np.ones(len(prints), bool)
    for first in range(len(prints)):
        if not pending[first]:
            continue
        pending[first] = False
        frontier = [first]
        while frontier:
            at = frontier.pop()
            rest = np.flatnonzero(pending)
            if not len(rest):
                break
            shared = (octets[rest] == octets[at]).sum(1)
            rest = rest[shared >= _BYTES - max_bits]
            near = rest[np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits]
            pending[near] = False
            links += [(int(prints[at]), int(prints[other])) for other in near]
            frontier += near.tolist()
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``max_bits`` or fewer bits.

    ``max_bits`` differing bits touch at most as many of the 8 bytes, so a
    pair shares at least ``8 - max_bits`` positional bytes. The inverted index
    has one posting list for each choice of that many positions and the bytes
    there: every pair to be found meets in a list, and a list can hold no more
    than the ``256 ** max_bits`` fingerprints that agree in those bytes.
    """
    print_bytes = 0xFF
    masks = []
    for free in combinations(range(_BYTES), max_bits):
        mask = (1 << 64) - 1 - sum(print_bytes << (8 * at) for at in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    postings = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask")) \
        .groupBy("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("octets")) \
        .agg(F.collect_list("fingerprint").alias("prints")) \
        .where(F.size("prints") > 1).select("prints")

    def linked(batches):
        for batch in batches:
            column = batch.column("prints")
            offsets = np.asarray(column.offsets)
            values = np.asarray(column.values).view(np.uint64)
            links = []
            pairs = np.flatnonzero(np.diff(offsets) == 2)  # most lists: one pair, all at once
            a, b = values[offsets[pairs]], values[offsets[pairs] + 1]
            near = np.bitwise_count(a ^ b) <= max_bits
            links.append(np.stack([a[near], b[near]], 1))
            for row in np.flatnonzero(np.diff(offsets) > 2):
                if found := _list_links(values[offsets[row]:offsets[row + 1]], max_bits):
                    links.append(np.array(found, np.uint64))
            both = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return postings.mapInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and a group is all that links reach. Copies share a fingerprint,
    so the search sees each fingerprint once, however many documents have it.

    Returns doc_id, fingerprint (signed long) and component_id, the smallest
    doc_id of the group. Null, empty and blank texts have fingerprint 0 and
    are linked like any other; repeated rows come back as often as they are
    given; rows without a doc_id are kept and get the group's id all the same,
    null only if no row of the group has one. Other columns are left out.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left") \
        .select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    component = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
