import json
import subprocess
import sys
from pathlib import Path

# Run in a subprocess because executor output can only be captured from outside the process.
PROGRAM = """
from stagetrace.session import build_session
from stagetrace.streaming.runtime import print_rows

spark = build_session("local[4]", {"spark.log.level": "OFF", "spark.ui.showConsoleProgress": "false"})
rows = spark.range(0, 400, 1, 8).selectExpr("id", "IF(id = 0, NULL, repeat(chr(233), 10000)) AS text")
print(print_rows(rows, console_bytes=1000))
spark.stop()
"""


def test_executors_print_each_row_once_without_interleaving():
    root = Path(__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-c", PROGRAM],
        cwd=root,
        capture_output=True,
        check=True,
        timeout=300,
    )
    rows = [
        json.loads(line)
        for line in result.stderr.splitlines()
        if line.startswith(b'{"id"')
    ]
    assert sorted(row["id"] for row in rows) == list(range(400))
    assert all(row["text"] == (chr(233) * 10000 if row["id"] else None) for row in rows)
    assert result.stdout.split() == [b"400"]
