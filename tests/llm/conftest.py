import pytest
from tokenizers import Tokenizer

from spatecast.llm.queries import BYTE_BPE_FILE
from spatecast.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a whole text to reference token ids using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
