"""Tokenizer files as encoders for Spark tasks.

A text is cut where its tokenizer's own pre-tokenizer always cuts, so equal pieces give
equal tokens and each worker has the library encode a piece once while it stays in a
bounded cache. Texts of tokenizers without such cuts are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

# Unicode white space, as the tokenizers' split patterns understand it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BETWEEN_SPACES = re.compile(f"[^{WHITE}]+")
# A byte-level tokenizer joins one space to the word behind it; of a longer run, the last one.
WITH_SPACE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# How word tokenizers cut lower-case text, and the same for text of ASCII and Latin-1 letters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# Byte-level models name each byte by a printable character: itself, or one from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
# Pieces that a worker remembers, about 200 bytes each, and the longest of them in characters.
# Longer ones, such as whole texts without spaces, are encoded each time: at most 600 bytes a
# piece bound the cache to 300 MB.
CACHED_PIECES = 500_000
CACHED_LENGTH = 40


def read_spec(path: str) -> tuple[str, bytes]:
    """Kind (``json`` or ``model``) and content of a tokenizer file, to be sent to tasks."""
    with open(path, "rb") as file:
        return path.rpartition(".")[2], file.read()


def version_of(spec: tuple[str, bytes]) -> str:
    return hashlib.sha256(spec[1]).hexdigest()


class Encoder:
    """Token ids of texts, without special tokens added, cut or padded."""

    def __init__(self, spec: tuple[str, bytes]):
        kind, content = spec
        self.pieces, self.special, self.known = None, [], {}
        if kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.batch = lambda texts: model.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode())
        self.batch = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        config = json.loads(content)
        self.special = [t["content"] for t in config["added_tokens"]]
        before = config["pre_tokenizer"] or {}
        steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
        if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not config["normalizer"]:
            self.pieces = WITH_SPACE
        elif (steps == ["NFC", "Replace", "Lowercase"] and before.get("type") == "Sequence"
              and [s["type"] for s in before["pretokenizers"]] == ["Split", "ByteLevel"]
              and before["pretokenizers"][0]["invert"] and before["pretokenizers"][0]["behavior"] == "Removed"):
            self.pieces = BETWEEN_SPACES
            if before["pretokenizers"][0]["pattern"] == {"Regex": WORD_PATTERN}:
                self.known = LatinPieces(tokenizer.model, self.special)

    def _cut(self, text: str) -> list[str]:
        if any(s in text for s in self.special):
            return [text]
        if self.pieces is BETWEEN_SPACES and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return text.split()  # the same, but for these four characters
        return self.pieces.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as consecutive 32-bit integers."""
        if self.pieces is None:
            return [array("I", ids).tobytes() for ids in self.batch(texts)]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        get, out, later = self.known.__getitem__, [], []
        for i, text in enumerate(texts):
            pieces = self._cut(text)
            try:
                out.append(b"".join(map(get, pieces)))
            except KeyError:
                out.append(b"")
                later.append((i, pieces))
        new = list({p for _, pieces in later for p in pieces if p not in self.known})
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            self.known.update((p, array("I", ids).tobytes()) for p, ids in zip(part, self.batch(part)))
        for i, pieces in later:
            out[i] = b"".join(map(get, pieces))
        for piece in new:
            if len(piece) > CACHED_LENGTH:
                self.known.pop(piece, None)
        return out


class LatinPieces(dict):
    """Ids of pieces. Pieces of ASCII and Latin-1 letters are cut as ``WORD_PATTERN`` cuts them and
    their parts go straight to the tokenizer's model; others are missing until they are stored."""

    def __init__(self, model, special: list[str]):
        super().__init__()
        self.model, self.special, self.parts = model, special, {}

    def clear(self) -> None:
        super().clear()
        if len(self.parts) > CACHED_PIECES:
            self.parts.clear()

    def __missing__(self, piece: str) -> bytes:
        if not LATIN.fullmatch(piece) or any(s in piece for s in self.special):
            raise KeyError(piece)
        low = piece.lower()
        ids = b"".join([self.parts.get(p) or self._part(p) for p in ([low] if low.isalpha() else LATIN_PARTS.findall(low))])
        if len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids

    def _part(self, part: str) -> bytes:
        named = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_NAMES)
        ids = array("I", [t.id for t in self.model.tokenize(named)]).tobytes()
        if len(part) <= CACHED_LENGTH:
            self.parts[part] = ids
        return ids


_loaded: dict[str, Encoder] = {}


def encoder(spec: tuple[str, bytes]) -> Encoder:
    """The worker's encoder for a tokenizer, loaded once."""
    version = version_of(spec)
    if version not in _loaded:
        _loaded.clear()
        _loaded[version] = Encoder(spec)
    return _loaded[version]


def text_slices(texts: list, most: int = 2_000_000):
    """Ranges of ``texts`` holding about ``most`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)
