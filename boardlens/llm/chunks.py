"""Encoding texts by their distinct chunks.

Where no token can span the start of a run of white space, a text's ids are the
ids of its chunks (white space and the word after it) one after another.  Prose
repeats its chunks, so each distinct one is segmented once and the ids are put
together by position.  The table of chunks lives in a dictionary that outlives
the task: Spark keeps a broadcast value in each Python worker, so later tasks
there find the words that earlier ones met.

Tokenizer patterns also end a run of letters where punctuation follows, so a word
and the punctuation after it are separate chunks, and "end", "end." and "end," are
segmented once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable

from pyspark import Broadcast
from pyspark.sql import SparkSession

from boardlens.llm.words import in_pieces

# Unicode's White_Space property, which tokenizer patterns call \s; Python's own \s has four control characters more.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PUNCTUATION = r"!-/:-@\[-`{-~"
MAX_CHUNKS = 1_000_000


def worker_memory(spark: SparkSession) -> Broadcast:
    """A dictionary that each Python worker fills for itself and keeps between tasks."""
    return spark.sparkContext.broadcast({})


class ChunkTable:
    """Ids of texts, as little-endian unsigned 32-bit integers.

    split cuts a text into chunks; encode gives the ids of many chunks.  The table forgets all it
    knows when it would hold more than most chunks, which costs time and changes no result.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[list[int]]],
                 most: int = MAX_CHUNKS):
        self.split, self.encode, self.most, self.known = split, encode, most, {}

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        out = []
        for part in in_pieces(list(texts), 64):
            chunks = [self.split(text or "") for text in part]
            parts = [list(map(self.known.get, c)) for c in chunks]
            missing = [[i for i, ids in enumerate(p) if ids is None] for p in parts]
            new = list({c[i] for c, m in zip(chunks, missing) for i in m})
            if new:
                if len(self.known) + len(new) > self.most:
                    self.known.clear()
                self.known.update(zip(new, (array("I", ids).tobytes() for ids in self.encode(new))))
            for c, p, m in zip(chunks, parts, missing):
                for i in m:
                    p[i] = self.known[c[i]]
                out.append(b"".join(p))
        return out


def tokenizer_chunks(memory: dict, path: str) -> ChunkTable:
    """The chunk table of a ``tokenizers`` file whose tokens start at white space or leave it out.

    Its tokens must not hold a letter together with punctuation after it.
    A special token's string inside a text becomes that token, and what lies around it is encoded
    as texts of their own; this is what the tokenizers library does unless told otherwise.
    """
    if path not in memory:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        marks = {*special, *map(str.lower, special)}
        around = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})").split

        def ids(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        # Most chunks are a word of Latin letters.  These reach the model as they are, but for the symbols that
        # stand for their bytes and for their case, so they can skip the costly steps before it.
        model = Tokenizer(tokenizer.model)
        no_case, no_space = ids("A") == ids("a"), ids(" \n a") == ids("a")
        symbols = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c + "a")[0][0][:-1]
                   for c in [" ", *re.findall(f"[{LETTERS}]", "".join(map(chr, range(128, 256))))]}
        plain = re.compile(f" ?[{LETTERS}]+").fullmatch
        space = "" if no_space else f"[{WHITE_SPACE}]*"
        find = re.compile(f"{space}[{LETTERS}]++(?![^{WHITE_SPACE}{PUNCTUATION}])|{space}[^{WHITE_SPACE}]+"
                          + ("" if no_space else f"|[{WHITE_SPACE}]+")).findall

        def split(text: str) -> list[str]:
            plainer = text.lower() if no_case and text.isascii() else text
            if not any(mark in plainer for mark in marks):
                return find(plainer)
            return [chunk for i, part in enumerate(around(text)) for chunk in ([part] if i % 2 else find(part))]

        def encode(chunks: list[str]) -> Iterable[list[int]]:
            is_plain = [bool(plain(c)) for c in chunks]
            words = [(c.lower() if no_case else c).translate(symbols) for c, p in zip(chunks, is_plain) if p]
            found = iter(model.encode_batch_fast(words, add_special_tokens=False))
            rest = [c for c, p in zip(chunks, is_plain) if not p]
            others = iter(tokenizer.encode_batch_fast(rest, add_special_tokens=False))
            return (next(found if p else others).ids for p in is_plain)

        memory[path] = ChunkTable(split, encode)
    return memory[path]
