import ast
from pathlib import Path

import pytest

import threshery

LAYERS = ["functions", "runtime", "operators", "sources", "plans", "streaming"]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    imported_layers = {
        node.module.split(".")[1]
        for path in Path(threshery.__path__[0], layer).rglob("*.py")
        for node in ast.walk(ast.parse(path.read_text(encoding="utf-8")))
        if isinstance(node, ast.ImportFrom) and node.module.startswith("threshery.")
    }
    assert imported_layers <= set(LAYERS[: LAYERS.index(layer) + 1])
