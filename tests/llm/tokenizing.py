"""Reference token IDs from encoding full texts directly with the tokenizer libraries."""

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def reference_token_ids(path, texts):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode(texts)
    encodings = Tokenizer.from_file(str(path)).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
