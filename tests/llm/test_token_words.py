"""Only tokenizers that ignore white space may be used word by word."""

from __future__ import annotations

import pytest

from tillroll.llm.bpe import tokenizer_definition
from tillroll.llm.token_files import WordIds


def test_tokenizers_with_tokens_for_white_space_are_refused():
    WordIds(tokenizer_definition("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="white space"):
        WordIds(tokenizer_definition("byte_bpe_50k.json"))
