"""A small synthetic patent dataset with hand-calculated expected counts."""

from tests.building import make_publication, record

PUBLICATIONS = [
    make_publication(
        "WO-9912345-A2", 19980910, ["C12N15/09", "C12N15/09"], ["US", "US", "DE"]
    ),
    make_publication("WO-9912345-A3", 19990105, ["C12N15/09"], ["US"]),
    make_publication(
        "WO-0123456-A1", 20000920, ["G06F19/12", "H04W12/06"], ["GB", None]
    ),
    make_publication("WO-2010123456-A1", 20100415, ["H04W72/04", "H04L29/06"], ["CN"]),
    make_publication("WO-2011000001-A1", 20100630, ["A61K38/00", "G06T7/00"], []),
    make_publication("WO-2012000002-A1", 0, ["C12N15/09"], ["JP"]),
    make_publication("WO-2013000003-A1", 20120702, ["G01N33/53"], ["FR"]),
    make_publication("EP-12345678-A1", 20010101, ["C12N15/09"], ["DE"], authority="EP"),
    make_publication("WO-2014000004-A1", None, ["C12N15/09"], ["US"]),
]

REGISTRY = [
    record("WO1999012345", "US", "0.25"),
    record("WO1999012345", "US", "0.25"),
    record("WO1999012345", "DE", "0.5"),
    record("WO2001023456", "GB", "0.5"),
    record("WO2001023456", "UK", "0.25"),
    record("WO2001023456", "KR", "0.25"),
    record("WO2010123456", "CN", "0.75"),
    record("WO2010123456", "NA", "0.25"),
    record("WO2011000001", "JP", "1"),
    record("WO2011000001", "US", "bad"),
    record("WO2012000002", "JP", "1"),
    record("WO2020999999", "US", "1"),
]

# Expected rows, in output order.
BIOTECH_COUNTS = [
    ("DE", 1998, 0.5),
    ("US", 1998, 0.5),
    ("GB", 2000, 0.5),
    ("KR", 2000, 0.25),
    ("UK", 2000, 0.25),
]
ICT_COUNTS = [
    ("GB", 2000, 0.5),
    ("KR", 2000, 0.25),
    ("UK", 2000, 0.25),
    ("JP", 2010, 1.0),
    ("CN", 2010, 0.75),
]
