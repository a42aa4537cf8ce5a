import json
import os

import pytest

from quarry import cli


def test_cli_validates_documents_and_rejects_repeated_keys(scratch, capsys):
    good = os.path.join(scratch, "good.json")
    with open(good, "w") as fh:
        json.dump({"connections": {"files": {"kind": "files"}},
                   "inputs": [{"name": "t", "connection": "files", "path": "/data/t"}],
                   "steps": [{"op": "filter", "output": "u", "table": "t", "condition": "true"}],
                   "outputs": [{"name": "u", "connection": "files", "path": "/out/u", "mode": "overwrite"}]}, fh)
    assert cli.main([good, "--validate-only"]) == 0
    assert "valid" in capsys.readouterr().out
    repeated = os.path.join(scratch, "repeated.json")
    with open(repeated, "w") as fh:
        fh.write('{"connections": {"files": {"kind": "files"}, "files": {"kind": "files"}}}')
    with pytest.raises(ValueError):
        cli.main([repeated, "--validate-only"])
