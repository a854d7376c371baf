"""Load SentencePiece BPE models and split text into pre-tokens that can be encoded independently."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


def model_path(name: str = DEFAULT_MODEL, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback and no normalisation other than a dummy prefix space.

    ``pieces`` maps the text of each normal piece, with plain spaces, to its id. ``without_prefix``
    is the serialised model with the dummy prefix disabled, as required to encode individual pre-tokens.
    """

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    without_prefix: bytes

    @staticmethod
    def load(path: str) -> "PieceModel":
        """Load a model on the driver and validate the properties that the operators rely on."""
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        types = model.SentencePiece
        pieces = {
            entry.piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == types.NORMAL
        }
        requirements = {
            "BPE with byte fallback": trainer.model_type == trainer.BPE
            and trainer.byte_fallback,
            "no normalisation": not (
                normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            ),
            "a space in front of the text": normalizer.add_dummy_prefix
            and not trainer.treat_whitespace_as_suffix,
            "no special pieces in text": all(
                e.type not in (types.USER_DEFINED, types.UNUSED) for e in model.pieces
            ),
            # Ensures that no merge crosses the start of a run of spaces, so pre-tokens are independent.
            "no space after the start of a piece": all(
                " " not in piece.lstrip(" ") for piece in pieces
            ),
            "a piece for every character of a piece": set("".join(pieces))
            <= pieces.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(
                f"{path} is not supported; it would need: {', '.join(unmet)}."
            )
        byte_ids = {
            e.piece: piece_id
            for piece_id, e in enumerate(model.pieces)
            if e.type == types.BYTE
        }
        normalizer.add_dummy_prefix = False
        return PieceModel(
            pieces,
            [entry.score for entry in model.pieces],
            [byte_ids[f"<0x{value:02X}>"] for value in range(256)],
            model.SerializeToString(),
        )


def add_dummy_prefix(texts: pa.Array) -> pa.Array:
    """Prepend the model's dummy prefix space to every non-empty text."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    return pc.if_else(
        pc.equal(texts, empty), texts, pc.binary_join_element_wise(empty, texts, space)
    )


def find_pre_token_offsets(code_units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pre-token offsets in bytes or code points. A pre-token is a run of spaces plus the following word."""
    is_space = code_units == ord(" ")
    is_boundary = np.zeros(len(code_units) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
