"""Token counts of a unigram tokenizer without producing the tokens.

The tokenizer splits a word into the vocabulary pieces with the highest sum of
scores.  An Aho-Corasick automaton lists all pieces inside a word in one
pass, and dynamic programming keeps, for every position, only the best score
and its number of pieces.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.columns import add_struct
from plantpulse.sources.tables import read_table

#: Marks the beginning of a word in the vocabulary.
MARK = "▁"
#: A space with the further spaces and the word after it.
UNIT = re.compile(" ( *[^ ]*)")
#: A character outside the vocabulary scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a worker remembers, and the longest of them.
CACHE_WORDS, CACHE_LENGTH = 400_000, 64


class Vocabulary(NamedTuple):
    pieces: tuple[tuple[str, float], ...]  #: text pieces with their scores
    byte_fallback: bool  #: an unknown character becomes one token per UTF-8 byte, else a run of them becomes one


def load_vocabulary(path: str) -> Vocabulary:
    """Text pieces of a sentencepiece model file.

    A model that stores merge ranks has no probabilities.  Its pieces get
    those of Zipf's law: the piece of rank r has a share of 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    text = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in text]
    if all(s == int(s) for s in scores):
        order = sorted(range(len(text)), key=lambda k: -scores[k])
        total = sum(1 / r for r in range(1, len(text) + 1))
        for rank, k in enumerate(order, 1):
            scores[k] = -math.log(rank * total)
    return Vocabulary(tuple(zip(map(model.id_to_piece, text), scores)), any(model.is_byte(i) for i in ids))


class Counter:
    """Counts the tokens of texts for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._find = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._find.add_word(piece, (len(piece), score))
        self._find.make_automaton()
        self._single = {p for p, _ in vocabulary.pieces if len(p) == 1}
        self._unknown = min((s for _, s in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self._bytes = vocabulary.byte_fallback
        self._known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word, which is split on its own.

        Equal scores are decided as the tokenizer does: the longest last piece
        wins, since a later candidate replaces a best path only with a higher
        score.
        """
        size = len(word)
        score, count, unknown = [0.0] + [-math.inf] * size, [0] * (size + 1), [False] * (size + 1)
        done = 0

        def complete(upto: int) -> None:
            # A character that is no piece may end a path as an unknown token.
            nonlocal done
            while done < upto:
                done += 1
                char = word[done - 1]
                if char not in self._single and score[done - 1] + self._unknown > score[done]:
                    score[done] = score[done - 1] + self._unknown
                    more = len(char.encode()) if self._bytes else int(not unknown[done - 1])
                    count[done], unknown[done] = count[done - 1] + more, True

        # Matches come by their last character, the longest first.
        for last, (length, own) in self._find.iter(word):
            complete(last)
            total = score[last + 1 - length] + own
            if total > score[last + 1]:
                score[last + 1], count[last + 1], unknown[last + 1] = total, count[last + 1 - length] + 1, False
        complete(size)
        return count[size]

    def text(self, text: str | None) -> int:
        """Tokens of a text; every run of spaces begins a word, and so does the text itself.

        A run stays with its word, since the vocabulary may have pieces of several spaces.
        """
        if not text:
            return 0
        known, total = self._known, 0
        text = text if text[0] == " " else " " + text
        for part in UNIT.findall(text) if "  " in text else text[1:].split(" "):
            n = known.get(part)
            if n is None:
                n = self.word(MARK + part.replace(" ", MARK))
                if len(part) <= CACHE_LENGTH:
                    if len(known) >= CACHE_WORDS:
                        known.clear()
                    known[part] = n
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: Vocabulary) -> Counter:
    return Counter(vocabulary)


def with_token_count(docs: DataFrame, vocabulary: Vocabulary, name: str = "tokens") -> DataFrame:
    """``docs`` with a struct column holding ``n_tokens``, the token count of ``text``.

    Null and empty texts have no tokens.  All rows and columns stay.  Time and
    memory grow in proportion to the longest word and text.
    """

    def batch(text: pa.Array) -> pa.Array:
        count = _counter(vocabulary).text
        return pa.StructArray.from_arrays([pa.array([count(t) for t in text.to_pylist()], pa.int64())], ["n_tokens"])

    return add_struct(docs, name, "n_tokens long", batch)


def document_tokens(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Tokens and characters of every document.

    ``model`` is a sentencepiece file; by default ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names.
    """
    vocabulary = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    return with_token_count(docs, vocabulary).select("doc_id", "tokens.n_tokens", n_chars)
