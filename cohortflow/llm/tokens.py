"""Public tokenizers, read from the files of their vocabularies."""

from __future__ import annotations

from functools import cache

import numpy as np

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE from a ``tokenizers`` JSON file whose ids follow the order of its merges.

    ``tiktoken`` does the work, about five times as fast. It gives up on white
    space of some hundred thousand characters; ``tokenizers`` encodes such texts.
    With ``special`` the strings of special tokens become these tokens, as
    ``tokenizers`` has it by default; without, they are ordinary text.
    """

    def __init__(self, path: str, special: bool):
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = not special
        added = {token.content: i for i, token in self.slow.get_added_tokens_decoder().items()}
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in token): i for token, i in self.slow.get_vocab().items() if token not in added
        }
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.allowed = set(added) if special else set()
        self.vocabulary = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in added.items()}

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, "uint32")


@cache
def load_byte_bpe(path: str, special: bool = False) -> ByteBpe:
    return ByteBpe(path, special)


class PieceBpe:
    """A ``sentencepiece`` model, with the bytes that each of its pieces stands for."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        whole = lambda i: self.model.id_to_piece(i).replace("▁", " ").encode()
        one = lambda i: bytes([int(self.model.id_to_piece(i)[1:-1], 16)])
        self.vocabulary = {i: (one if self.model.is_byte(i) else whole)(i) for i in range(self.model.get_piece_size())}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), "uint32")


@cache
def load_piece_bpe(path: str) -> PieceBpe:
    return PieceBpe(path)
