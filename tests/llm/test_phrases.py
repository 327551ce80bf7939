"""Phrase mining against counts of every run of words."""

import collections
import random
import re

from hexfleet.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    """Texts with common phrases, odd white space, repeats and texts without words."""
    rng = random.Random(11)
    words = ["new", "York", "city", "a", "é\x1cx", " b", "of", "the"]
    rows = []
    for i in range(400):
        parts = [rng.choice(["New York city", "of the", "new york", *words]) + rng.choice([" ", " ", "\t", ", ", "\n", "!"]) for _ in range(12)]
        rows.append((i % 350, "".join(parts), rng.choice(["en", "en", "de", None])))
    return rows + [(900, None, "en"), (901, "", "fr"), (902, " .,\r\n", "fr"), (None, "of the " * 3000, "en"), (903, "of the", "und")]


def expected(rows, most, least):
    found, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, counts in found.items():
        common = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in common.items():
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and 2 * b >= a for q, b in common.items()):
                continue
            score, k = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def test_phrases_match_counts_of_all_runs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id BIGINT, text STRING, lang STRING, phrase STRING")
    assert {tuple(r) for r in phrases.mine_phrases(docs, most=25).collect()} == expected(rows, 25, 10)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([(10**12, 10**12 + 1, 10**12 + 3)], "a BIGINT, l BIGINT, r BIGINT")
    found = counts.select(phrases._score(counts.a, counts.l, counts.r)).first()[0]
    assert found == 10**6 * 10**24 // ((10**12 + 1) * (10**12 + 3))
