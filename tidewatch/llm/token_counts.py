"""Token counts at every prefix of a text.

For each word a table holds the exact number of tokens of each of its prefixes.
It is filled from left to right: a prefix ends in the one token that fits its
length and may follow the last token of the shorter prefix before it. Counts of
whole texts are sums over words, and the longest prefix within a token budget is
read from the same tables without encoding anything again.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewatch.llm.bpe import CACHED_LENGTH, PIECES, Encoder, encoder, parts, read_vocabulary
from tidewatch.llm.shared import read_table

_PIECES = regex.compile(PIECES)
#: The same pattern for ASCII text, several times as fast.
_ASCII_PIECES = re.compile(PIECES.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9")
                           .replace("?A-Za-z+", "?[A-Za-z]+").replace("?0-9+", "?[0-9]+"), re.ASCII)
#: Most words whose counts a Python worker keeps (about 100 bytes each), and most left neighbours of a token.
CACHED_WORDS, CACHED_PAIRS = 1_500_000, 2_000
#: After a word of letters, each of these is a piece and a token of its own.
_MARKS = (".", ",")


class PrefixCounts(dict):
    """Tokens of ``" " + word``; ``prefixes`` gives the count of each of its prefixes too."""

    def __init__(self, source: Encoder) -> None:
        super().__init__()
        self.encoder = source
        self.tokens = list(source.ranks)
        self.pieces: dict[str, int] = {}
        #: Finds the tokens that end at each byte, longest first; a character stands for a byte.
        #: Each comes with the tokens that it is known to follow, or not to follow.
        self.endings = ahocorasick.Automaton()
        for token, rank in source.ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token), {}))
        self.endings.make_automaton()

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their bytes are encoded together."""
        return self.encoder.piece_ranks(self.tokens[left] + self.tokens[right]) == [left, right]

    def piece(self, data: bytes) -> list[int]:
        """Token counts after each byte of one piece of the split pattern."""
        count, last, done = [0], [-1], 0
        for at, (token, length, follows) in self.endings.iter(data.decode("latin-1")):
            if at < done:  # a longer token fitted
                continue
            start = at + 1 - length
            if start:
                left = last[start]
                fits = follows.get(left)
                if fits is None:
                    fits = self.may_follow(left, token)
                    if len(follows) < CACHED_PAIRS:
                        follows[left] = fits
                if not fits:
                    continue
            done = at + 1
            count.append(count[start] + 1)
            last.append(token)
        return count

    def prefixes(self, part: str) -> list[int]:
        """Token counts of every prefix, by characters, from 0 to the whole part."""
        counts, done = [0], 0
        for piece in _PIECES.findall(part):
            if piece[0] == "'" or piece.isspace():  # a shorter prefix may be split in another way
                at = len(counts) - 1
                counts += [len(self.encoder.rank_list(part[:at + k])) for k in range(1, len(piece) + 1)]
                done += len(self.encoder.rank_list(piece))
            else:
                by_byte = self.piece(piece.encode())
                counts += [done + by_byte[end] for end in accumulate(len(c.encode()) for c in piece)]
                done = counts[-1]
        return counts

    def whole_piece(self, piece: str) -> int:
        """Tokens of one piece of the split pattern; pieces other than words are few and short."""
        out = self.pieces.get(piece)
        if out is None:
            out = self.piece(piece.encode())[-1]
            if len(piece) <= CACHED_LENGTH and len(self.pieces) < CACHED_WORDS // 4:
                self.pieces[piece] = out
        return out

    def __missing__(self, word: str) -> int:
        if word.isalpha():
            out = self.piece((" " + word).encode())[-1]
        elif word[-1:] in _MARKS and word[:-1].isalpha():
            return self[word[:-1]] + 1
        else:
            first, *others = (_ASCII_PIECES if word.isascii() else _PIECES).findall(" " + word)
            out = self[first[1:]] if first[1:].isalpha() else self.whole_piece(first)
            out += sum(map(self.whole_piece, others))
        if len(word) <= CACHED_LENGTH and len(self) < CACHED_WORDS:
            self[word] = out
        return out

    def count(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the text, and characters of its longest prefix of at most ``budget`` tokens."""
        total, fitting, cut = 0, 0, False
        for segment, token in self.encoder.segments(text):
            if token is not None:
                full, words, ends = [segment], [], [1]
            else:
                full, words = parts(segment)
                ends = [self.prefixes(p)[-1] for p in full]
                ends += map(self.__getitem__, words)
            here = sum(ends)
            if not cut and total + here > budget:
                cut = True
                # Every part but an empty first one has a token, so the cut is among the first of them.
                done = list(accumulate(islice(ends, budget - total + 2), initial=total))
                k = bisect_right(done, budget) - 1
                whole = [*full, *(" " + w for w in words[:k + 1 - len(full)])] if k >= len(full) else full
                inside = [0] if token is not None else self.prefixes(whole[k])
                fitting += sum(map(len, whole[:k])) + max(i for i, n in enumerate(inside) if done[k] + n <= budget)
            elif not cut:
                fitting += len(segment)
            total += here
        return total, fitting


@lru_cache(maxsize=2)
def prefix_counts(source: str) -> PrefixCounts:
    return PrefixCounts(encoder(source))


def count_tokens(docs: DataFrame, vocabulary: str, budget: int = 1024, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per input row: key, n_bytes, n_tokens, over_limit and fitting_chars.

    ``fitting_chars`` is the length of the longest prefix that needs at most
    ``budget`` tokens. Null texts count as empty, null keys stay null, repeated rows
    give repeated rows, and other columns are ignored.
    """
    schema = f"_key {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [counts.count(t, budget) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([n for n, _ in found], pa.int64()), pa.array([n > budget for n, _ in found], pa.bool_()),
                 pa.array([c for _, c in found], pa.int64())],
                ["_key", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema).withColumnRenamed("_key", key)


def token_counts_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed 1,024 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), read_vocabulary(path), budget=1024)
