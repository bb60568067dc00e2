import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers
from reelwright.plans import plots
from tests.helpers import read_records, collect_sorted_tuples


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    return b"".join(
        (
            encode_varint(tag * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag * 8 + 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def make_lookup_model(embeddings):
    """Build a synthetic ONNX model that returns each token's row of `embeddings` as its hidden state."""

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    initializer = encode_protobuf(
        (1, len(embeddings)),
        (1, embeddings.shape[1]),
        (2, 1),
        (8, b"table"),
        (9, embeddings.astype("<f4").tobytes()),
    )
    gather_node = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    inputs = (11, encode_value_info(b"input_ids", 7)), (
        11,
        encode_value_info(b"attention_mask", 7),
    )
    graph = encode_protobuf(
        (1, gather_node),
        (2, b"lookup"),
        (5, initializer),
        *inputs,
        (12, encode_value_info(b"states", 1))
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.fixture
def model_dir(tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "pilot": 1, "thief": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(make_lookup_model(np.eye(3)))
    return str(tmp_path)


def test_embed_plots_pretrained_encodes_every_film(spark, odd_dir, model_dir):
    embeddings = dict(
        plots.embed_plots_pretrained(spark, odd_dir, model_dir, dimension=3).collect()
    )
    assert len(embeddings) == len(read_records(odd_dir, "films"))
    assert embeddings[2] == [0.5, 0, 0.5]
