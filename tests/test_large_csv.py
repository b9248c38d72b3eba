"""A CSV file of 300 MB is parsed in slices within a fixed amount of memory."""

import os
import subprocess
import sys

PARSE = r'''
import resource
import pyarrow as pa
from rentlens.sources.csv_files import _parse

row = "星河湾".encode() * 300 + b',"East, ""7""",1500\n'
content = b"addr,area,price\n" + row * (300_000_000 // len(row))
files = pa.RecordBatch.from_arrays([pa.array(["big.csv"]), pa.array([content], pa.binary())], ["path", "content"])
expected = content.count(b"\n") - 1
del content
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
found = 0
for part in _parse([files]):
    records = part.column(3)[0].as_py()
    assert part.column(2)[0].as_py() == ["addr", "area", "price"] and records[-1][1:] == ['East, "7"', "1500"]
    found += len(records)
assert found == expected, (found, expected)
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before)
'''


def test_memory_does_not_follow_the_file():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", PARSE], capture_output=True, text=True, cwd=root)
    assert done.returncode == 0, done.stderr
    # kilobytes beyond those that hold the file itself
    assert int(done.stdout.split()[-1]) < 100_000
