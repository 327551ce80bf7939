"""Removal of passages that an earlier document already holds, word by word.

Every run of 50 words gets a Rabin-Karp hash.  Spark counts the hashes over all
documents and finds the first document of each; in later documents, the runs
that repeat merge into maximal intervals, which are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexfleet.llm.blocks import among, flat, held_twice, in_blocks, own_id, shared_signatures
from hexfleet.llm.shingles import run_hashes, window_minima, word_hashes

WINDOW = 50
#: Equal windows have equal least hashes of the runs of this many words in them.
PROBE = 8
SECOND = np.uint64(0xD6E8FEB86659FD93)


def _probes(words: np.ndarray) -> np.ndarray:
    """For every window, the least hash of the short runs in it."""
    return window_minima(run_hashes(words, PROBE), WINDOW - PROBE + 1)


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Mask of the ``length`` positions that a run of ``width`` from one of ``starts`` covers."""
    change = np.zeros(length + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return change[:length].cumsum() > 0


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each run of ``WINDOW`` words that also starts in a document of smaller ``key``.

    Returns for every row of ``docs``: the key, n_words, n_removed and kept (the
    other words, unchanged, one space between them).  Words are what ASCII white
    space separates.  Repeats are judged on the texts as given, so overlapping
    runs all count.  Rows that share a key keep what only they have in common;
    rows without a key come last.  Null, empty and short texts lose nothing.

    A window whose probe occurs in one document only can't repeat, so its hashes
    aren't sent.  The others are counted by a pair of independent 64-bit hashes.
    """
    blocks = in_blocks(docs, key, text)
    shared = shared_signatures(blocks, lambda value: np.unique(_probes(word_hashes(value, fold=False))))

    def windows(block: pa.Table, common: pa.Table) -> pa.Table:
        words = [word_hashes(value.as_py(), fold=False) for value in block["text"]]
        probes = [_probes(w) for w in words]
        known = np.union1d(flat(common, "signatures"), held_twice([np.unique(p) for p in probes]))
        ids, one, two = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for doc_id, w, p in zip(block["id"].to_pylist(), words, probes):
            at = np.flatnonzero(among(p, known))
            if len(at):
                one.append(run_hashes(w, WINDOW)[at])
                two.append(run_hashes(w, WINDOW, SECOND)[at])
                ids.append(np.full(len(at), doc_id))
        ids, one, two = map(np.concatenate, (ids, one, two))
        order = np.lexsort((ids, two, one))
        ids, one, two = ids[order], one[order], two[order]
        new = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])[: len(one)])
        last = np.append(new[1:], len(one)) - 1
        number = block["block"][0].as_py() if block.num_rows else 0
        return pa.table(
            {
                "block": pa.array(np.full(len(new), number, np.int32)),
                "hash": one[new].view(np.int64),
                "check": two[new].view(np.int64),
                "first": ids[new],
                "last": ids[last] if len(new) else ids,
            }
        )

    held = (
        blocks.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(windows, "block INT, hash BIGINT, check BIGINT, first BIGINT, last BIGINT")
    )
    same = Window.partitionBy("hash", "check")
    repeated = held.select("block", "hash", "last", F.min("first").over(same).alias("first")).filter("first < last")

    def cut(block: pa.Table, repeats: pa.Table) -> pa.Table:
        hashes, firsts = (repeats[c].to_numpy() for c in ("hash", "first"))
        order = np.argsort(hashes, kind="stable")
        hashes, firsts = hashes[order], firsts[order]
        rows = []
        for doc_id, value in zip(block["id"].to_pylist(), block["text"]):
            value = value.as_py() or ""
            words = value.encode().split()
            gone = np.zeros(len(words), dtype=bool)
            if len(hashes) and len(words) >= WINDOW:
                runs = run_hashes(word_hashes(value, fold=False), WINDOW).view(np.int64)
                at = np.searchsorted(hashes, runs).clip(max=len(hashes) - 1)
                gone = covered(np.flatnonzero((hashes[at] == runs) & (firsts[at] < doc_id)), WINDOW, len(words))
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "n_words", "n_removed", "kept"])

    left = (
        blocks.groupBy("block")
        .cogroup(repeated.groupBy("block"))
        .applyInArrow(cut, "id BIGINT, n_words BIGINT, n_removed BIGINT, kept STRING")
    )
    return left.select(own_id().alias(key), "n_words", "n_removed", "kept")
