"""Removal of repeated byte strings by longest previous factors.

The longest previous factor of a position is the longest string from there that also
starts in an earlier document.  It is found in suffix order, from the nearest positions
above and below that belong to an earlier document.  Where it reaches 50 bytes, the
string is cut; so the first copy stays and later ones go.

Only text that can repeat is sorted.  Equal strings of 50 bytes have the same least
hash of their short substrings, their probe, so a text falls into pieces by probe.
Blocks of documents first exchange digests of their pieces: of equal pieces, all but
that of the earliest document go.  Bytes are sent for the earliest one alone, and only
where other pieces with its probe may hold a part of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.llm.blocks import GROUPS_PER_PARTITION, among, flat, group_count, held_twice, in_blocks, own_id, shared_signatures
from hexfleet.llm.rows import stored_and_freed
from hexfleet.llm.shingles import MULTIPLIER, mixed, run_hashes, window_minima

LENGTH = 50
#: Bytes in a probe: long enough to be rare, short enough to lie in every string often.
PROBE = 20
#: A probe in more blocks than this (a common short line, say) has its strings compared one
#: by one, each in a group of its own content, so that no group grows with the corpus.
COMMON_BLOCKS = 64
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
CUT = "id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY"


def _probes(data: bytes) -> np.ndarray:
    """The probe of the string that starts at each byte."""
    return window_minima(run_hashes(BYTE_VALUES[np.frombuffer(data, np.uint8)], PROBE), LENGTH - PROBE + 1)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base)]), dtype=np.uint64)


def digests(data: bytes, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:stop]`` for every pair, the same wherever the bytes lie."""
    values = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(MULTIPLIER, len(data))[:-1], dtype=np.uint64)])
    moved = (sums[stop] - sums[start]) * _powers(INVERSE, len(data))[start]
    return mixed(mixed(moved) + (stop - start).astype(np.uint64))


def ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop."""
    sizes = stop - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


class Pieces:
    """The pieces of a block's texts whose probes are wanted, as arrays of equal length.

    ``text`` tells the text, ``start`` and ``stop`` which strings begin in the piece,
    ``digest`` its content, and ``group`` which pieces may share a string with it.
    """

    def __init__(self, texts: list[bytes], facts: pa.Table):
        probes = [_probes(data) for data in texts]
        wanted = np.union1d(flat(facts, "signatures"), held_twice([np.unique(p) for p in probes]))
        common = np.unique(flat(facts, "common"))
        parts = [self._of_text(i, data, own, wanted, common) for i, (data, own) in enumerate(zip(texts, probes)) if len(own)]
        empty = np.empty(0, np.int64)
        self.text, self.start, self.stop = (np.concatenate([empty, *(p[k] for p in parts)]) for k in range(3))
        self.digest, self.group = (np.concatenate([empty.view(np.uint64), *(p[k] for p in parts)]) for k in (3, 4))

    @staticmethod
    def _of_text(number: int, data: bytes, probes: np.ndarray, wanted: np.ndarray, common: np.ndarray) -> tuple:
        begins = np.flatnonzero(np.concatenate([[True], probes[1:] != probes[:-1]]))
        ends, values = np.append(begins[1:], len(probes)), probes[begins]
        take, single = among(values, wanted), among(values, common)
        alone = ranges(begins[take & single], ends[take & single])
        take &= ~single
        start, stop = np.concatenate([begins[take], alone]), np.concatenate([ends[take], alone + 1])
        digest = digests(data, start, stop + LENGTH - 1) if len(start) else probes[:0]
        return np.full(len(start), number), start, stop, digest, np.concatenate([values[take], digest[take.sum() :]])


def earliest(keys: tuple[np.ndarray, ...], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the entry with the least id, that entry's group) of entries with equal keys."""
    order = np.lexsort((ids, *keys))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group


def has_previous_factor(texts: list[bytes], firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of ``LENGTH`` bytes: its text, its start there, and whether its longest
    previous factor, the one in a text with smaller ``firsts``, reaches ``LENGTH``.

    ``firsts`` must ascend.  From every place in suffix order, the nearest one with a
    smaller value is looked for upwards and downwards, as long as all suffixes
    between share ``LENGTH`` bytes: beyond that no factor is long enough.
    """
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(0, sizes - LENGTH + 1)
    which = np.repeat(np.arange(len(texts)), counts)
    start = ranges(np.zeros(len(texts), np.int64), counts)
    suffix = (np.cumsum(sizes) - sizes)[which] + start
    beginnings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[suffix].view(f"S{LENGTH}").ravel()
    order = np.argsort(beginnings, kind="stable")
    value, ranked = firsts[which[order]], beginnings[order]
    joined = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])[: len(order) + 1]
    reaches = np.zeros(len(order), dtype=bool)
    for step in (-1, 1):
        near = np.arange(len(order)) + step
        # Whether all suffixes from here to the near one share LENGTH bytes.
        same = joined[:-1].copy() if step < 0 else joined[1:].copy()
        going = np.flatnonzero(same)
        while len(going):
            going = going[value[near[going]] >= value[going]]
            over = near[going]
            near[going], same[going] = near[over], same[over]
            going = going[same[going]]
        reaches |= same
    found = np.empty(len(order), dtype=bool)
    found[order] = reaches
    return which, start, found


def drop_repeated_substrings(docs: DataFrame, key: str = "doc_id", text: str = "text", common_blocks: int = COMMON_BLOCKS) -> DataFrame:
    """Cut each string of ``LENGTH`` bytes that also starts in a document of smaller ``key``.

    Texts are taken as UTF-8 bytes.  Returns for every row of ``docs``: the key,
    n_bytes, n_removed, n_spans (removed runs) and kept (the other bytes, which
    may begin inside a character).  Repeats are judged on the texts as given, so
    overlaps count.  Rows that share a key keep what only they have in common; rows
    without a key come last.  Null, empty and short texts lose nothing.
    """
    blocks = in_blocks(docs, key, F.col(text).cast("binary"))
    groups = group_count(docs)
    shared = stored_and_freed(shared_signatures(blocks, lambda value: np.unique(_probes(value or b"")), common_blocks))

    def announce(block: pa.Table, facts: pa.Table) -> pa.Table:
        ids, pieces = block["id"].to_numpy(), Pieces(_texts(block), facts)
        owner = ids[pieces.text]
        least, _ = earliest((pieces.digest, pieces.group), owner)
        bucket = (pieces.group[least] >> np.uint64(17)) % np.uint64(groups // GROUPS_PER_PARTITION)
        order = np.argsort(bucket, kind="stable")
        found, begins = np.unique(bucket[order], return_index=True)
        dealt = np.split(least[order], begins[1:]) if len(found) else []
        return pa.table(
            {
                "bucket": pa.array(found.astype(np.int32)),
                "block": pa.array(np.full(len(found), _number(block), np.int32)),
                "grp": _arrays([pieces.group[part].view(np.int64) for part in dealt]),
                "digest": _arrays([pieces.digest[part].view(np.int64) for part in dealt]),
                "first": _arrays([owner[part] for part in dealt]),
            }
        )

    def compare_digests(bucket: pa.Table) -> pa.Table:
        group, digest = flat(bucket, "grp"), flat(bucket, "digest")
        local = flat(bucket, "first").view(np.int64)
        least, equal = earliest((digest, group), local)
        first = local[least][equal]
        _, kind, kinds = np.unique(group[least], return_inverse=True, return_counts=True)
        sends = (kinds[kind] > 1)[equal] & (local == first)
        told = sends | (first < local)
        sizes = np.concatenate([chunk.value_lengths().to_numpy() for chunk in bucket["digest"].chunks])
        ends = np.cumsum(sizes)[:-1]
        keep = np.split(told, ends)
        return pa.table(
            {
                "block": bucket["block"],
                **{
                    name: _arrays([v[k] for v, k in zip(np.split(values, ends), keep)], kind)
                    for name, values, kind in (
                        ("digest", digest.view(np.int64), pa.int64()),
                        ("first", first, pa.int64()),
                        ("sends", sends, pa.bool_()),
                    )
                },
            }
        )

    announced = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        announce, "bucket INT, block INT, grp ARRAY<BIGINT>, digest ARRAY<BIGINT>, first ARRAY<BIGINT>"
    )
    told = announced.groupBy("bucket").applyInArrow(
        compare_digests, "block INT, digest ARRAY<BIGINT>, first ARRAY<BIGINT>, sends ARRAY<BOOLEAN>"
    )
    facts = shared.unionByName(stored_and_freed(told.filter(F.size("digest") > 0)), allowMissingColumns=True)

    def send(block: pa.Table, facts: pa.Table) -> pa.Table:
        ids, texts = block["id"].to_numpy(), _texts(block)
        pieces = Pieces(texts, facts)
        sends = np.concatenate([np.empty(0, bool), *(c.flatten().to_numpy(zero_copy_only=False) for c in facts["sends"].chunks)])
        wanted = np.unique(flat(facts, "digest")[sends.astype(bool)])
        least, _ = earliest((pieces.digest,), ids[pieces.text])
        least = least[among(pieces.digest[least], wanted)]
        rows = [texts[t][a : b + LENGTH - 1] for t, a, b in zip(*(v[least].tolist() for v in (pieces.text, pieces.start, pieces.stop)))]
        return pa.table(
            {
                "part": pa.array((pieces.group[least] % np.uint64(groups)).astype(np.int32)),
                "block": pa.array(np.full(len(least), _number(block), np.int32)),
                "digest": pieces.digest[least].view(np.int64),
                "first": ids[pieces.text[least]],
                "piece": pa.array(rows, pa.binary()),
            }
        )

    def compare_bytes(part: pa.Table) -> pa.Table:
        part = part.sort_by("first")
        which, start, found = has_previous_factor(part["piece"].to_pylist(), part["first"].to_numpy())
        which, start = which[found], start[found]
        new = np.ones(len(which), dtype=bool)
        new[1:] = (which[1:] != which[:-1]) | (start[1:] != start[:-1] + 1)
        new = np.flatnonzero(new)
        last = np.append(new[1:], len(which))[: len(new)] - 1
        rows = part.select(["block", "digest"]).take(pa.array(which[new]))
        return rows.append_column("start", pa.array(start[new])).append_column("stop", pa.array(start[last] + 1))

    sent = blocks.groupBy("block").cogroup(facts.groupBy("block")).applyInArrow(
        send, "part INT, block INT, digest BIGINT, first BIGINT, piece BINARY"
    )
    factors = stored_and_freed(sent.groupBy("part").applyInArrow(compare_bytes, "block INT, digest BIGINT, start BIGINT, stop BIGINT"))
    partly = factors.select("block", F.col("digest").alias("partly"), "start", "stop")

    def cut(block: pa.Table, facts: pa.Table) -> pa.Table:
        ids, texts = block["id"].to_numpy(), _texts(block)
        pieces = Pieces(texts, facts)
        owner = ids[pieces.text]
        least, equal = earliest((pieces.digest,), owner)
        first, known = owner[least], pieces.digest[least]
        told, at = np.unique(flat(facts, "digest"), return_index=True)
        if len(told):
            place = np.searchsorted(told, known).clip(max=len(told) - 1)
            elsewhere = flat(facts, "first").view(np.int64)[at][place]
            first = np.where(told[place] == known, np.minimum(first, elsewhere), first)
        late = owner > first[equal]
        text, start, stop = pieces.text[late], pieces.start[late], pieces.stop[late]

        # Pieces of their earliest document lose only what other pieces hold.
        spans = facts.filter(pc.is_valid(facts["partly"]))
        digest = spans["partly"].to_numpy().view(np.uint64)
        order = np.argsort(digest, kind="stable")
        own = np.flatnonzero(~late & among(pieces.digest, digest[order]))
        low, high = (np.searchsorted(digest[order], pieces.digest[own], side) for side in ("left", "right"))
        span, own = order[ranges(low, high)], np.repeat(own, high - low)
        text = np.concatenate([text, pieces.text[own]])
        start = np.concatenate([start, pieces.start[own] + spans["start"].to_numpy()[span]])
        stop = np.concatenate([stop, pieces.start[own] + spans["stop"].to_numpy()[span]])

        order = np.argsort(text, kind="stable")
        ends = np.searchsorted(text[order], np.arange(len(texts) + 1))
        rows = []
        for i, (doc_id, data) in enumerate(zip(ids.tolist(), texts)):
            mine = order[ends[i] : ends[i + 1]]
            if not len(mine):
                rows.append((doc_id, len(data), 0, 0, data))
                continue
            change = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(change, start[mine], 1)
            np.add.at(change, stop[mine] + LENGTH - 1, -1)
            gone = change[:-1].cumsum() > 0
            runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append((doc_id, len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    everything = facts.unionByName(partly, allowMissingColumns=True)
    left = blocks.groupBy("block").cogroup(everything.groupBy("block")).applyInArrow(cut, CUT)
    return left.select(own_id().alias(key), "n_bytes", "n_removed", "n_spans", "kept")


def _texts(block: pa.Table) -> list[bytes]:
    return [value or b"" for value in block["text"].to_pylist()]


def _number(block: pa.Table) -> int:
    return block["block"][0].as_py() if block.num_rows else 0


def _arrays(values: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.Array:
    return pa.array(values, pa.list_(kind))
