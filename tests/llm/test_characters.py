"""Every Unicode character is split and encoded as the tokenizer libraries do."""

import os
import sys

import tiktoken
from tokenizers import Tokenizer

from sluice.llm import bpe

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_all_code_points_with_an_english_ending():
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    fast = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoder = bpe.BytePairEncoder(ranks)
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"{c}'s a{c}1 " for c in characters[k : k + 2000]) for k in range(0, len(characters), 2000)]
    differs_fast = 0
    for text, other in zip(texts, fast.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = [i for piece in encoder.encode([p.encode() for p in bpe.pieces_of(text)]) for i in piece]
        assert ids == library.encode_ordinary(text)
        differs_fast += ids != other.ids
    assert differs_fast == 0
