"""Read the vocabulary files of public tokenizers. A job reads them once and broadcasts them."""

import base64
import math
import os
from pathlib import Path

import sentencepiece

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks tokens for some single bytes")
    return ranks


def read_piece_scores(path: str) -> dict[str, float]:
    """Read a SentencePiece model's piece log-probabilities, replacing space markers with spaces.

    Unigram models store log-probabilities directly. BPE models store only integer ranks, so their
    probabilities are derived from the piece ids using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        total = sum(1 / (i + 1) for i in ids)
        scores = [-math.log((i + 1) * total) for i in ids]
    return {
        model.id_to_piece(i).replace("▁", " "): score for i, score in zip(ids, scores)
    }
