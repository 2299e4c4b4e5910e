"""Word segmentation with a general dictionary, a user dictionary and a character model.

Every way to cut a text is a path through the graph of its possible words.  The best
path is found by dynamic programming: words score the logarithm of their share in
the dictionary's text, and a character or a run of ASCII letters and digits that no
dictionary has scores like a word seen once.  User words win: of all paths, those
count that have the most characters in user words.

The dictionaries cannot know every name.  Such a name falls apart into neighbouring
single characters, which are then read anew by the character model: it tags each as
the begin, middle or end of a word or as a word of its own, and the likeliest tags
(Viterbi) say where the words are.

Each task holds both dictionaries and the model.  Their size follows the language,
not the number of posts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.operators.batches import in_parts

UNIT = 1_000_000  # scores are whole millionths of a logarithm, so that sums are exact
USER_CHARACTER = 10 ** 12  # more than any text's words can score otherwise
BEFORE = {"B": "ES", "M": "BM", "E": "BM", "S": "ES"}  # tags that may stand before a tag


class WordGraph:
    """Finds the best words of a text; ``base`` and ``user`` map words to frequencies, ``tags`` (kind, state, symbol) to scores."""

    def __init__(self, base: dict[str, int], user: dict[str, int | None], tags: dict[tuple[str, str, str], int]):
        known = {word: freq for word, freq in base.items() if word and freq > 0}
        self.total = max(2, sum(known.values()))
        self.unknown = self.score_of(1)
        self.user = {word for word in user if word}
        self.scores = {word: self.score_of(freq) for word, freq in known.items()}
        for word in self.user:
            self.scores[word] = len(word) * USER_CHARACTER + self.score_of(max(user[word] or 1, known.get(word, 1)))
        self.beginnings = {word[:i] for word in self.scores for i in range(1, len(word) + 1)}
        self.tags = tags
        self.least = min((score for (kind, _, _), score in tags.items() if kind == "emit"), default=0)
        self.retagged = lru_cache(100_000)(self.tagged_words)

    def score_of(self, freq: int) -> int:
        return round(UNIT * math.log(freq / self.total))

    def best_path(self, text: str) -> list[str]:
        """The words of a text without whitespace; of equally good words at a place the longest."""
        best: list[int | None] = [0] + [None] * len(text)
        came = [0] * (len(text) + 1)

        def offer(end: int, score: int, start: int) -> None:
            if best[end] is None or score > best[end]:
                best[end], came[end] = score, start

        run = None  # the best unknown run of letters and digits up to here: its score and start
        for i, ch in enumerate(text):
            fresh = best[i] + self.unknown
            run = (fresh, i) if not (ch.isascii() and ch.isalnum()) or run is None or fresh > run[0] else run
            offer(i + 1, *run)
            if not (ch.isascii() and ch.isalnum()):
                run = None
            end = i + 1
            while end <= len(text) and (word := text[i:end]) in self.beginnings:
                if word in self.scores:
                    offer(end, best[i] + self.scores[word], i)
                end += 1
        words, end = [], len(text)
        while end:
            words.append(text[came[end]:end])
            end = came[end]
        return words[::-1]

    def tagged_words(self, text: str) -> list[str]:
        """The words that the likeliest tags of the characters make; a tag that a character lacks scores least."""
        score = {tag: self.tags.get(("start", tag, ""), -math.inf) + self.tags.get(("emit", tag, text[0]), self.least)
                 for tag in "BS"}
        paths = {tag: tag for tag in score}
        for ch in text[1:]:
            steps = {tag: max((score.get(old, -math.inf) + self.tags.get(("next", old, tag), -math.inf), old)
                              for old in BEFORE[tag]) for tag in "BMES"}
            paths = {tag: paths.get(old, "") + tag for tag, (_, old) in steps.items()}
            score = {tag: value + self.tags.get(("emit", tag, ch), self.least) for tag, (value, _) in steps.items()}
        likeliest = max("ES", key=lambda tag: score.get(tag, -math.inf))
        if score.get(likeliest, -math.inf) == -math.inf:
            return list(text)
        words, start = [], 0
        for i, tag in enumerate(paths[likeliest], start=1):
            if tag in "ES":
                words.append(text[start:i])
                start = i
        return words

    def tokens(self, text: str) -> list[str]:
        """Words of two or more characters, in order with repeats."""
        found = []
        for part in text.split():
            stretch = ""
            for word in [*self.best_path(part), ""]:
                if len(word) == 1 and not word.isascii() and word not in self.user:
                    stretch += word
                    continue
                found += self.retagged(stretch) if len(stretch) > 1 else []
                stretch = ""
                found.append(word)
        return [word for word in found if len(word) >= 2]


def word_graph_segmenter(base: DataFrame, user: DataFrame, tags: DataFrame):
    """A Column -> Column function; base has ``word, freq``, user the same, tags ``kind, state, symbol, score``."""
    parts = ({r.word: r.freq for r in base.select("word", "freq").collect()},
             {r.word: r.freq for r in user.select("word", "freq").collect()},
             {(r.kind, r.state, r.symbol): r.score for r in tags.select("kind", "state", "symbol", "score").collect()})
    shared = base.sparkSession.sparkContext.broadcast(parts)

    @F.arrow_udf("array<string>")
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        graph = WordGraph(*shared.value)
        for texts in in_parts(batches):
            yield pa.array([None if text is None else graph.tokens(text) for text in texts.to_pylist()],
                           pa.list_(pa.string()))

    return segment
