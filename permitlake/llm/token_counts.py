"""Count greedy WordPiece tokens in linear time without building the pieces (LinMaxMatch: Song et al., 2021).

The vocabulary is stored as a trie. When the next character has no transition, the node's *failure link* gives the
node to resume from, and its *pop count* gives the number of tokens longest-match-first would have emitted by then.
No character is read twice.
"""

from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from permitlake.llm.pieces import PieceVocabulary
from permitlake.llm.tasks import BroadcastHandle, apply_text_udf, sanitise_text
from permitlake.llm.words import split_words

_WORD_START, _WORD_REST, _DEAD_END = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 18


class WordPieceCounter:
    """Counts tokens with an automaton built from word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_WORD_REST, piece) for piece in continuation_pieces
        }
        self._failure = [_DEAD_END] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                self._failure[node], self._pops[node] = (
                    (_WORD_REST, 1)
                    if node in terminal_nodes
                    else self._recover(parent, character)
                )

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> "WordPieceCounter":
        """Build a counter from a vocabulary whose continuation pieces start with `continuation_prefix`."""
        pieces = list(pieces)
        return cls(
            (piece for piece in pieces if not piece.startswith(continuation_prefix)),
            (
                piece.removeprefix(continuation_prefix)
                for piece in pieces
                if piece.startswith(continuation_prefix)
            ),
        )

    @classmethod
    def from_sentence_pieces(cls, vocabulary: PieceVocabulary) -> "WordPieceCounter":
        """Build a counter from a SentencePiece vocabulary. Space-prefixed and single-character pieces can start a word."""
        pieces = vocabulary.spellings.values()
        return cls(
            (
                piece.removeprefix(" ")
                for piece in pieces
                if piece.startswith(" ") or len(piece) == 1
            ),
            (piece for piece in pieces if not piece.startswith(" ")),
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _recover(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` has a transition. Return the next node and the total pop count."""
        pop_count = 0
        while True:
            node, pop_count = self._failure[node], pop_count + self._pops[node]
            if node == _DEAD_END:
                return node, pop_count
            if character in self._children[node]:
                return self._children[node][character], pop_count

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if longest-match-first cannot tokenise it."""
        node, token_count = _WORD_START, 0
        for character in word:
            if (child := self._children[node].get(character)) is None:
                child, pop_count = self._recover(node, character)
                if child == _DEAD_END:
                    return 0
                token_count += pop_count
            node = child
        while node not in (_WORD_REST, _DEAD_END):
            node, token_count = self._failure[node], token_count + self._pops[node]
        return token_count if node == _WORD_REST else 0


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_tokens` and `n_unknown`. No shuffle is required.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenised counts as one
    unknown token. Null and blank texts have zero counts. Counts depend only on the text, so null and duplicate IDs
    pass through. Other columns are ignored, and empty input gives empty output.
    """
    broadcast = BroadcastHandle(docs.sparkSession, counter)

    def create_batch_counter() -> Callable[[pa.Array], pa.Array]:
        count_pieces = lru_cache(_WORD_CACHE_SIZE)(broadcast().count)

        def count_batch(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            piece_counts = np.fromiter(map(count_pieces, words.spellings()), np.int64)
            counts = [
                np.diff(words.offsets),
                words.sum_by_text(np.maximum(piece_counts, 1)),
                words.sum_by_text(piece_counts == 0),
            ]
            return pa.StructArray.from_arrays(
                counts, ["n_words", "n_tokens", "n_unknown"]
            )

        return count_batch

    counts = apply_text_udf(
        create_batch_counter,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        sanitise_text("text"),
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
