"""Load a SentencePiece vocabulary. Only the piece table is read; this package implements its own segmentation."""

import math
import os
from dataclasses import dataclass

import sentencepiece

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# Zipf-Mandelbrot rank offset, which flattens the distribution for the top ranks.
_RANK_SHIFT = 10


@dataclass(frozen=True)
class PieceVocabulary:
    """The `spellings` and `log_probabilities` of regular pieces by id, and the 256 `byte_ids` by byte value."""

    spellings: dict[int, str]
    log_probabilities: dict[int, float]
    byte_ids: list[int]

    @classmethod
    def load(cls, model_path: str | None = None) -> "PieceVocabulary":
        """Load a model with byte fallback, defaulting to the one in the `TOKENIZER_DIR` directory.

        Unigram scores are already log-probabilities. BPE scores are integers that only rank the merges, so BPE
        pieces are assigned probabilities by rank using Zipf's law.
        """
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            total = sum(1 / (rank + _RANK_SHIFT) for rank in range(len(ids)))
            scores = [
                -math.log((rank + _RANK_SHIFT) * total) for rank in range(len(ids))
            ]
        spellings = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in ids
        }
        return cls(spellings, dict(zip(ids, scores)), byte_ids)

    @property
    def size(self) -> int:
        return max([*self.spellings, *self.byte_ids]) + 1

    def encodings(self) -> list[bytes]:
        """Return the byte sequence for each piece id. Control pieces map to empty bytes."""
        table = [
            self.spellings.get(piece_id, "").encode() for piece_id in range(self.size)
        ]
        for value, piece_id in enumerate(self.byte_ids):
            table[piece_id] = bytes([value])
        return table
