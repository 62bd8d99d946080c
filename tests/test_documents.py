import pytest
from railspark.operators.records import car_document

# Stream lines made up for the test: bare, quoted and junk coordinates,
# leading zeros, an extra key, a truncated line and an empty one.
LINES = [
    ("1.json", 1, '{"iSegment":11,"kmh":30.5,"CarOrient":"2","LATACC":-005,"latitude":-22.5,"longitude":119.1}'),
    ("1.json", 2, '{"iSegment":12,"LATACC":012,"latitude":"-22.5","longitude":"119.1","note":"x"}'),
    ("1.json", 3, '{"iSegment":13,"latitude":"n/a","longitude":119.1}'),
    ("1.json", 4, '{"iSegment":14,"latitude":-22.'),
    ("1.json", 5, ""),
    ("1.json", 6, '{"iSegment":15}'),
]


def _model(line):
    """Line-by-line reading with Python's json module, leading zeros removed first."""
    import json
    import math
    import re

    lead = re.compile(r"([:\[,]\s*-?)0+(\d)")
    number = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    try:
        doc = json.loads(lead.sub(r"\1\2", line))
        if not isinstance(doc, dict):
            raise ValueError(line)
    except ValueError:
        return (None,) * 10 + (line,)

    def coord(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, str):
            v = float(v) if number.match(v) else None
        return float(v) if v is not None and math.isfinite(float(v)) else None

    def whole(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    def real(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def text(v):
        return None if v is None else v if isinstance(v, str) else json.dumps(v)

    return (
        whole(doc.get("iSegment")), real(doc.get("SomatTime")), real(doc.get("kmh")), text(doc.get("CarOrient")),
        text(doc.get("EorL")), text(doc.get("Direction")), whole(doc.get("LATACC")), real(doc.get("PipeA")),
        coord(doc.get("latitude")), coord(doc.get("longitude")), None,
    )



@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_documents_matches_line_by_line_reading(spark, scale):
    import os

    from railspark.plans import jobs
    from railspark.session import table

    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    lines = table(spark, data_dir, "feed_lines").collect()
    want = {(r.file_name, r.line_no): _model(r.line) for r in lines if r.line != ""}
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in jobs.parsed_feed_lines(spark, data_dir).collect()}
    assert got == want

# Lines made up for the test.
VALID = ['{"iSegment":2}', ' {"iSegment":02} ', '{"iSegment":-005}\r', "{}", '{"a":[1,{"b":null}],"c":true}', '{"a":1,"a":"2"}', '{"":3}']
INVALID = [
    '{"iSegment":2}]', '{"iSegment":2}] xyz', "{'iSegment':2}", '{"iSegment":NaN}', '{"iSegment":Infinity}', '{"a":1', '{"a":1}}',
    '{"a":1},{"a":2}', '{"a":1}{"b":2}', '{"a":1} //c', '{"a":1}]}, {"d":[{"a":1}', '{a:1}', '{"a":1,}', '{"a":+1}', "[1]", "1", '"x"',
    "null", " ", "\r",
]
