"""Byte-pair encoding by a deterministic automaton over tokens.

A BPE vocabulary is a ranked list of merges.  Each merge (left, right) changes
the automaton that accepts exactly the correct token sequences by one gadget:
behind every arc labelled ``left``, the arc labelled ``right`` goes away, and an
arc labelled with the merged token goes round both.  All arcs with one label
lead to one state, so a state is named by the token that reached it, and the
arcs out of a state follow from the ranks of the merges that made the two
tokens.  The full table would hold tokens times tokens entries; arcs are
therefore worked out when a word first asks for them and then kept.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Unicode's white space; the tokenizer's patterns mean this set by \s.
SPACE = r"\t-\r \x85\xa0  -     　"
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: str.split cuts at these too, though they aren't white space to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Entries that a worker keeps of each kind, and as many again that it used before: runs of
#: letters between white space, their words, arcs and reading states.  All take some 120 MB at most.
KEPT_RUNS = 150_000
KEPT_WORDS = 60_000
KEPT_ARCS = 100_000
KEPT_STEPS = 50_000
ROWS_AT_ONCE = 500


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others by code points from 256."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Recent(dict):
    """Values that ``make`` works out from their keys, kept while they are in use.

    Once there are ``most``, they become the older half.  Those asked for again move
    back; the others go when the newer half is full the next time.
    """

    def __init__(self, most: int, make: Callable):
        super().__init__()
        self.most, self.make, self.older = most, make, {}

    def forget(self) -> None:
        self.clear()
        self.older = {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = self.copy()
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class TokenAutomaton:
    """Encoder for the vocabulary in a tokenizer file's JSON text.

    Token ids come as bytes, four for each, so that runs of them are joined at once.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("the tokenizer must be a BPE model whose words end in " + WORD_END)
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born = dict.fromkeys(self.ids.values(), -1)
        for rank, (left, right) in enumerate(model["merges"]):
            pair, merged = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.rank[pair] = rank
            if merged not in self.parts:
                self.parts[merged], self.born[merged] = pair, rank
        self.beginnings = {t[:n] for t in (t.removesuffix(WORD_END) for t in self.ids) for n in range(len(t) + 1)}
        self.letters = byte_letters()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.steps = Recent(KEPT_STEPS, self.step)
        self.arcs = Recent(KEPT_ARCS, lambda arc: self.has_arc(*arc))
        self.words = Recent(KEPT_WORDS, self.encode_word)
        self.runs = Recent(KEPT_RUNS, self.encode_run)

    def has_arc(self, state: int, token: int, before: int | None = None) -> bool:
        """Whether ``token`` may follow ``state`` once the merges ranked under ``before`` are in."""
        rank = self.rank.get((state, token))
        if rank is not None and (before is None or rank < before):
            return False
        if self.born[state] > self.born[token]:
            return self.has_arc(self.parts[state][1], token, self.born[state])
        if self.born[token] >= 0:
            return self.has_arc(state, self.parts[token][0], self.born[token] + 1)
        return True

    def step(self, read: str) -> tuple[str, tuple, tuple]:
        """The reading state after the letters ``read``: their longest end that begins a
        token, and the (token, length) ending here, longest first, inside and at the
        end of a word."""
        state = read
        while state not in self.beginnings:
            state = state[1:]
        ends = [state[i:] for i in range(len(state))]
        inner, final = (
            tuple((self.ids[e + mark], len(e)) for e in ends if self.is_reachable(self.ids.get(e + mark)))
            for mark in ("", WORD_END)
        )
        return state, inner, final

    def encode_word(self, word: str) -> bytes:
        """The tokens of one pre-split word.

        Runs over the word's bytes once.  At each of them exactly one of the tokens
        that end there has an arc from the state in which the rest before it ends.
        """
        data, letters, steps, arcs = word.encode(), self.letters, self.steps, self.arcs
        state, last, starts, size = "", [-1], [0], len(data)
        for end, byte in enumerate(data, 1):
            state, inner, final = steps[state + letters[byte]]
            for token, length in final if end == size else inner:
                start = end - length
                if not start or arcs[last[start], token]:
                    last.append(token)
                    starts.append(start)
                    break
        tokens, end = [], size
        while end:
            tokens.append(last[end])
            end = starts[end]
        return array("i", tokens[::-1]).tobytes()

    def encode_run(self, run: str) -> bytes:
        """The tokens of all words in a run of letters without white space."""
        return b"".join(map(self.words.__getitem__, WORD.findall(run)))

    @functools.cache
    def is_reachable(self, token: int | None) -> bool:
        """Whether ``token`` exists and the merges make it when they run over its own letters."""
        if token is None:
            return False
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.is_reachable(left) and self.is_reachable(right) and self.has_arc(left, right, self.born[token])

    def encode(self, text: str) -> bytes:
        """The token ids of a text; a special token's string in it becomes that token."""
        ids: list[bytes] = []
        pieces = self.split_special.split(text) if self.split_special else [text]
        for i, piece in enumerate(pieces):
            if i % 2:
                ids.append(array("i", [self.special[piece]]).tobytes())
                continue
            # Sigma is lowered alike everywhere; str.lower would look at its neighbours.
            lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            plain = not any(c in lowered for c in SEPARATORS)
            found = lowered.split() if plain else regex.split(f"[{SPACE}]+", lowered)
            ids.extend(map(self.runs.__getitem__, found))
        return b"".join(ids)

    def forget(self) -> None:
        """Free all that was worked out for the words read so far."""
        for known in (self.steps, self.arcs, self.words, self.runs):
            known.forget()


@functools.lru_cache(maxsize=2)
def automaton(tokenizer_json: str) -> TokenAutomaton:
    """The automaton of a tokenizer file's text, compiled once in each process."""
    return TokenAutomaton(tokenizer_json)


@functools.lru_cache(maxsize=2)
def arc_labels(tokenizer_json: str) -> pa.Array:
    """The label of each token's arcs, by token id."""
    spec = json.loads(tokenizer_json)
    known = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([known.get(i, "") for i in range(1 + max(known))], pa.string())


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_json: str, column: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``, the token ids (array<int>) of the whole text in ``column``.

    A null text counts as empty and gets no tokens.  All rows and all other
    columns stay; an earlier column named ``into`` is replaced.
    """
    return _per_row(docs, tokenizer_json, column, into, "array<int>", automaton, _encoded, TokenAutomaton.forget)


def decode_ids(docs: DataFrame, tokenizer_json: str, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the text that the token ids in ``column`` stand for; null ids give
    an empty text."""
    return _per_row(docs, tokenizer_json, column, into, "string", arc_labels, _decoded)


def _encoded(texts: pa.Array, automaton: TokenAutomaton) -> pa.Array:
    out = [automaton.encode(x.as_py() or "") for x in texts]
    ends = np.cumsum([0, *(len(x) // 4 for x in out)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(out), dtype=np.int32)))


def _decoded(ids: pa.Array, labels: pa.Array) -> pa.Array:
    """The labels of the arcs taken, one space between them."""
    ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), labels.take(ids.flatten())), " ")


def _per_row(
    docs: DataFrame,
    tokenizer_json: str,
    column: str,
    into: str,
    kind: str,
    compiled_from: Callable,
    work: Callable,
    finish: Callable | None = None,
) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept = [c for c in docs.columns if c != into]
    given = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(column).alias("__given"))
    schema = given.drop("__given").withColumn(into, F.lit(None).cast(kind)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compiled_from(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                result = work(part.column(len(kept)), compiled)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], result], names=[*kept, into])
        # Workers outlive their tasks, and later stages need the memory.
        if finish:
            finish(compiled)

    return given.mapInArrow(run, schema)
