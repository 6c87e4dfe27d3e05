"""The log job on made-up lines, checked against a plain-Python reading of the rules."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from ledgerline.plans import logs

# Made-up gateway log lines covering each kind of dirt the job must handle.
LINES = [
    '{"timestamp":"2026-01-01T00:00:01Z","endpoint":"/api/a","method":"GET","status":200,"response_time_ms":10.5}',
    '{"timestamp":"2026-01-01T09:00:02+09:00","endpoint":"  ","method":"","status":"404","response_time_ms":" 20 "}',
    '{"timestamp":"2026-01-01 00:00:03","endpoint":null,"status":null,"response_time_ms":null}',
    '{"timestamp":"2026-01-01T00:00:04.123Z","endpoint":"/api/b","method":"post","status":"200.0","response_time_ms":"n/a"}',
    '{"timestamp":"bad-time","endpoint":"/api/c","status":500,"response_time_ms":5}',
    '{"timestamp":1767225600,"endpoint":"/api/c","status":500,"response_time_ms":5}',
    '{"timestamp":"10:00:00","status":200}',
    '{"timestamp":"2026-01-01T00:00:05Z","endpoint":"/api/a","status":700,"response_time_ms":1e3}',
    '{"timestamp":"2026-01-01T00:00:06Z","endpoint":"/api/a","status":42,"response_time_ms":-5}',
    '{"timestamp":"2026-01-01T00:00:07Z","endpoint":"/api/a","status":"abc","response_time_ms":"inf"}',
    '{"timestamp":"2026-01-01T00:00:08Z","endpoint":"/API/A/","status":0,"response_time_ms":30,'
    '"client":{"ip":"10.0.0.1","agent":"x"},"request":{"id":"r1","bytes":1.50,"tags":["a"]}}',
    "[1,2]",
    "null",
    "42",
    "{'timestamp': '2026-01-01T00:00:09Z'}",
    '{"timestamp":"2026-01-01T00:00:10Z"',
    "   ",
    '{"timestamp":"2026-01-01T00:00:01Z","endpoint":"/api/a","method":"GET","status":200,"response_time_ms":10.5}',
    '{"response_time_ms":"NaN","timestamp":"2026-01-01T00:00:11Z","endpoint":"/api/a","status":" 201 "}',
    '{"timestamp":"2026-01-01T00:00:12Z","endpoint":"/api/d","status":599.5,"response_time_ms":12.345}',
]

TS = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _reject(_):
    raise ValueError("non-finite constant")


def parse(line):
    """Kind and field texts of one line: strings as is, numbers as written."""
    if not line.strip():
        return "blank", None
    try:
        obj = json.loads(line, parse_float=str, parse_int=str, parse_constant=_reject)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None

    def text(v):
        if v is None or isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        return json.dumps(v, separators=(",", ":"))

    return "object", {k: text(v) for k, v in obj.items()}


def instant(t):
    m = TS.match(t) if isinstance(t, str) else None
    if not m:
        return None
    zone = m.group(4) or "Z"
    zone = "+00:00" if zone == "Z" else zone
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{zone}").astimezone(dt.timezone.utc)
    except ValueError:
        return None


def number(t):
    if t is None:
        return None
    s = t.strip()
    return Decimal(s) if NUM.match(s) else None


def quantile(values, q):
    s = sorted(values)
    pos = Decimal(len(s) - 1) * Decimal(str(q))
    lo = int(pos)
    hi = lo if pos == lo else lo + 1
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


def expected(lines=None):
    recs = []
    for i, line in enumerate(LINES if lines is None else lines):
        kind, f = parse(line)
        if kind != "object":
            continue
        ts = instant(f.get("timestamp"))
        if ts is None:
            continue
        recs.append((i, ts, f.get("endpoint"), f.get("method"), number(f.get("status")), number(f.get("response_time_ms"))))
    present = [r[5] for r in recs if r[5] is not None]
    med = quantile(present, 0.5) if present else None
    filled = [r[5] if r[5] is not None else med for r in recs]
    q1, q3 = quantile(filled, 0.25), quantile(filled, 0.75)
    lower, upper = q1 - Decimal("1.5") * (q3 - q1), q3 + Decimal("1.5") * (q3 - q1)
    rows = []
    for r, lat in zip(recs, filled):
        status = r[4] if r[4] is not None else Decimal(0)
        anomaly = lat < 0 or (status != 0 and not (100 <= status <= 599))
        rows.append((
            r[1].strftime("%Y-%m-%dT%H:%M:%SZ"),
            "/unknown" if r[2] is None or not r[2].strip() else r[2],
            "UNKNOWN" if r[3] is None or not r[3].strip() else r[3],
            int(status),
            float(lat.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)),
            anomaly,
            lat < lower or lat > upper,
        ))
    bounds = tuple(float(b.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) for b in (lower, upper))
    return rows, bounds, med, len(present), recs, filled


@pytest.fixture(scope="module")
def lines_df(spark):
    import datetime

    base = datetime.datetime(2026, 1, 2, tzinfo=datetime.timezone.utc)
    rows = [(1000 + i, f"gw-01/2026-01-0{1 + i % 2}.jsonl", base, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_no bigint, source_file string, received_at timestamp, line string")


def test_cleaned_records_and_statistics(spark, lines_df):
    want_rows, want_bounds, med, n_present, recs, _ = expected()
    frames = logs.preprocess(lines_df)
    got = [tuple(r) for r in frames.cleaned.collect()]
    assert sorted(got, key=repr) == sorted(want_rows, key=repr)
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    b = logs.response_time_bounds(frames).first()
    assert (b.lower, b.upper) == want_bounds
    m = logs.response_time_median(frames).first()
    assert (m.value_count, Decimal(str(m.median))) == (n_present, med)
    s = logs.log_summary(frames).first()
    assert s.total_records == len(want_rows)
    assert s.anomaly_count == sum(r[5] for r in want_rows)
    assert s.outlier_count == sum(r[6] for r in want_rows)
    assert s.filled_response_time_count == sum(1 for r in recs if r[5] is None)
    assert [tuple(r) for r in logs.anomalies(frames).collect()] == [r for r in got if r[5]]


def test_quarantine_reasons(spark, lines_df):
    got = {r.line_no - 1000: r.reason for r in logs.bad_lines(lines_df).collect()}
    want = {i: parse(line)[0] for i, line in enumerate(LINES) if parse(line)[0] in ("malformed", "not_object")}
    assert got == want


def test_flat_records_keep_text_and_numbers_as_written(spark, lines_df):
    got = {r.line_no - 1000: r for r in logs.log_records(lines_df).collect()}
    for i, line in enumerate(LINES):
        kind, f = parse(line)
        if kind != "object":
            assert i not in got
            continue
        row = got[i]
        for k in logs.LOG_FIELDS:
            assert row[k] == f.get(k), (i, k)
    assert got[10].client_ip == "10.0.0.1" and got[10].request_bytes == "1.50" and got[10].request_id == "r1"
    assert got[7].response_time_ms == "1e3"


def test_unparseable_timestamps(spark, lines_df):
    got = sorted((r.line_no - 1000, r.timestamp) for r in logs.unparseable_timestamps(lines_df).collect())
    assert got == [(4, "bad-time"), (5, "1767225600"), (6, "10:00:00")]


def test_repeated_lines(spark, lines_df):
    got = [(r.first_line_no, r.copies) for r in logs.repeated_lines(lines_df).collect()]
    assert got == [(1000, 2)]


def test_endpoint_daily_error_rate(spark, lines_df):
    rows, *_ = expected()
    got = {(r.endpoint, r.day): (r.requests, r.server_errors, r.error_rate)
           for r in logs.endpoint_daily_error_rate(logs.requests(lines_df)).collect()}
    want = {}
    for r in rows:
        key = (r[1], r[0][:10])
        n, e = want.get(key, (0, 0))
        want[key] = (n + 1, e + (500 <= r[3] <= 599))
    assert got == {k: (n, e, e / n) for k, (n, e) in want.items()}


def per_record():
    rows, _, _, _, recs, filled = expected()
    return [(r[1], row[1], row[3], lat, row[5]) for r, row, lat in zip(recs, rows, filled)]


def test_endpoint_quantiles_and_fences(spark, lines_df):
    frames = logs.preprocess(lines_df)
    by_ep = {}
    for ts, ep, status, lat, _ in per_record():
        by_ep.setdefault(ep, []).append((status, lat))
    q = {r.endpoint: r for r in logs.endpoint_latency_quantiles(frames).collect()}
    fences = {r.endpoint: r for r in logs.endpoint_iqr_outliers(frames).collect()}
    assert set(q) == set(by_ep) == set(fences)
    for ep, vals in by_ep.items():
        lats = [v for _, v in vals]
        assert q[ep].requests == len(vals)
        assert q[ep].server_errors == sum(500 <= s <= 599 for s, _ in vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p95", 0.95)):
            assert q[ep][name] == float(quantile(lats, p)), (ep, name)
        q1, q3 = quantile(lats, 0.25), quantile(lats, 0.75)
        lo, hi = q1 - Decimal("1.5") * (q3 - q1), q3 + Decimal("1.5") * (q3 - q1)
        assert fences[ep].outliers == sum(v < lo or v > hi for v in lats)
        assert fences[ep].lower == float(lo.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_hourly_health_and_status_classes(spark, lines_df):
    frames = logs.preprocess(lines_df)
    recs = per_record()
    hourly = {(r.hour.replace(tzinfo=None), r.endpoint): r for r in logs.hourly_endpoint_health(frames).collect()}
    want = {}
    for ts, ep, status, lat, anomaly in recs:
        key = (ts.replace(minute=0, second=0, microsecond=0, tzinfo=None), ep)
        want.setdefault(key, []).append((status, lat, anomaly))
    assert set(hourly) == set(want)
    for key, vals in want.items():
        r = hourly[key]
        assert (r.requests, r.anomalies) == (len(vals), sum(a for _, _, a in vals))
        mean = sum(v for _, v, _ in vals) / len(vals)
        assert r.avg_response_time_ms == float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
    classes = {(r.day, r.status_class): r.records for r in logs.status_class_daily(logs.requests(lines_df)).collect()}
    want_c = {}
    for ts, _, status, _, _ in recs:
        c = f"{str(status)[0]}xx" if 100 <= status <= 599 else ("none" if status == 0 else "invalid")
        want_c[(ts.strftime("%Y-%m-%d"), c)] = want_c.get((ts.strftime("%Y-%m-%d"), c), 0) + 1
    assert classes == want_c


def test_approximate_quantiles_within_rank_error(spark, lines_df):
    frames = logs.preprocess(lines_df)
    lats = sorted(float(v) for *_, v, _ in per_record())
    n = len(lats)
    for r in logs.approx_latency_quantiles(frames).collect():
        positions = [i for i, v in enumerate(lats) if v == r.value]
        assert positions and min(abs(i - r.q * n) for i in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_against_plain_python(spark, data_dir, folder):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/{folder}/api_log_lines.parquet").to_pandas()
    table = table.sort_values("line_no").reset_index(drop=True)
    texts = [None if v is None else str(v) for v in table["line"]]
    rows, bounds, med, n_present, recs, _ = expected(texts)
    frames = logs.preprocess(spark.read.parquet(f"{data_dir}/{folder}/api_log_lines.parquet"))
    got = sorted((tuple(r) for r in frames.cleaned.collect()), key=repr)
    assert got == sorted(rows, key=repr)
    b = logs.response_time_bounds(frames).first()
    assert (b.lower, b.upper) == bounds
    bad = {r.line_no: r.reason for r in logs.bad_lines(spark.read.parquet(f"{data_dir}/{folder}/api_log_lines.parquet")).collect()}
    want_bad = {int(table["line_no"][i]): parse(t)[0] for i, t in enumerate(texts)
                if t is not None and parse(t)[0] in ("malformed", "not_object")}
    assert bad == want_bad
    flat = {r.line_no: r for r in logs.log_records(spark.read.parquet(f"{data_dir}/{folder}/api_log_lines.parquet")).collect()}
    for i, t in enumerate(texts):
        kind, fields = parse(t) if t is not None else ("blank", None)
        if kind != "object":
            continue
        row = flat[int(table["line_no"][i])]
        assert tuple(row[k] for k in logs.LOG_FIELDS) == tuple(fields.get(k) for k in logs.LOG_FIELDS), t


def test_approximate_endpoint_median_within_rank_error(spark, lines_df):
    frames = logs.preprocess(lines_df)
    by_ep = {}
    for _, ep, _, lat, _ in per_record():
        by_ep.setdefault(ep, []).append(float(lat))
    for r in logs.approx_endpoint_latency_median(frames).collect():
        vals = sorted(by_ep[r.endpoint])
        n = len(vals)
        assert r.requests == n
        positions = [i for i, v in enumerate(vals) if v == r.median]
        assert positions and min(abs(i - n / 2) for i in positions) <= 0.01 * n + 1


def test_fields_are_read_at_their_own_level(spark):
    # Made-up gateway log lines.
    lines = [
        ('{"client":{"status":5,"ip":1.50},"status":"200","response_time_ms":1e3,"endpoint":"a\\"9"}', ("200", "1e3", "1.50")),
        ('{"request":{"status":7},"status":null,"response_time_ms":-0.10}', (None, "-0.10", None)),
        ('\u3000{"status":200.0}', ("200.0", None, None)),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(lines)], "line_no bigint, line string")
    got = {r.line_no: (r.status, r.response_time_ms, r.client_ip) for r in logs.log_records(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(lines)}


def test_text_after_an_object_makes_a_line_malformed(spark):
    # Made-up gateway log lines.
    lines = ['{"status":1} x', '{"status":1}{"status":2}', '{"status":1},{"status":2}', "[1]", "null", "3", '{"status":01}', '{"status":1']
    df = spark.createDataFrame([(i, "g", text) for i, text in enumerate(lines)], "line_no bigint, source_file string, line string")
    got = [r.reason for r in logs.bad_lines(df).orderBy("line_no").collect()]
    assert got == ["malformed"] * 3 + ["not_object"] * 3 + ["malformed"] * 2


def test_values_are_exact(spark):
    def record(ms):
        # Made-up gateway log line.
        return f'{{"timestamp":"2026-03-01T12:00:00Z","status":200,"response_time_ms":{ms}}}'

    values = ["0.1", "0.1", "0.7", "0.7", "1.6"]
    df = spark.createDataFrame([(i, "g", dt.datetime(2026, 3, 1), record(v)) for i, v in enumerate(values)],
                               "line_no bigint, source_file string, received_at timestamp, line string")
    # The upper fence is 0.7 + 1.5 * 0.6 = 1.6; a value equal to it is no outlier.
    assert not [r for r in logs.preprocess(df).cleaned.collect() if r.is_outlier]
    one = spark.createDataFrame([(0, "g", dt.datetime(2026, 3, 1), record("1e19"))], df.schema)
    assert logs.response_time_median(logs.preprocess(one)).first().median == 1e19
    one = spark.createDataFrame([(0, "g", dt.datetime(2026, 3, 1), record("1.1234567891"))], df.schema)
    assert logs.response_time_median(logs.preprocess(one)).first().median == 1.1234567891


def test_latency_shifts_equal_all_cuts(spark):
    # Latencies made up for the test: one endpoint gets slower, one has ties, one never changes, one has a single day.
    levels = {"/slow": [10, 12, 11, 30, 33, 31, 29], "/ties": [1, 2, 1], "/same": [0.1, 0.1, 0.1], "/once": [4], "/two": [5, 3]}
    lines = [json.dumps({"timestamp": f"2026-01-{d + 1:02d}T00:00:0{k}Z", "endpoint": e, "method": "GET", "status": 200, "response_time_ms": v + k - 1})
             for e, days in levels.items() for d, v in enumerate(days) for k in range(3)]
    frame = spark.createDataFrame([(k, "f", None, line) for k, line in enumerate(lines)], "line_no long, source_file string, received_at timestamp, line string")
    got = {r.endpoint: tuple(r)[1:] for r in logs.endpoint_latency_shifts(logs.preprocess(frame)).collect()}

    def spread(part):
        return sum((v - sum(part) / len(part)) ** 2 for v in part)

    want = {}
    for endpoint, days in levels.items():
        if len(days) > 1:
            cut = min(range(1, len(days)), key=lambda c: (round(spread(days[:c]) + spread(days[c:]), 9), c))
            least = spread(days[:cut]) + spread(days[cut:])
            want[endpoint] = (f"2026-01-{cut + 1:02d}", sum(days[:cut]) / cut, sum(days[cut:]) / (len(days) - cut), None if len(set(days)) == 1 else 1 - least / spread(days))
    assert got.keys() == want.keys()
    for endpoint, row in want.items():
        assert got[endpoint][0] == row[0] and got[endpoint][1:] == pytest.approx(row[1:])
