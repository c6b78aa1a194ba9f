"""Column rules on small hand-built rows, including odd ones."""

import hashlib

from pyspark.sql import functions as F

from trailmark.functions import agents, contacts, identity, urls
from trailmark.functions.cookies import cookie_name_count, cookie_pairs, cookie_value
from trailmark.operators import hits as H


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_cookie_header_rules(spark):
    df = spark.createDataFrame([("a=1; b=x=y; a=2; c",), (" =x;  _vsid = v1 ; ;_ga=GA1.1.2.3",), (None,)], "h string")
    p = cookie_pairs(F.col("h"))
    rows = df.select(cookie_value(p, "a"), cookie_value(p, "b"), cookie_value(p, "c"),
                     cookie_value(p, "_vsid"), cookie_name_count(p)).collect()
    assert tuple(rows[0]) == ("2", "x=y", "", None, 3)
    assert rows[1][3] == " v1" and rows[1][4] == 2
    assert rows[2][4] == 0 and rows[2][0] is None


def test_any_whitespace_in_a_cookie_header_is_trimmed(spark):
    headers = ["a=1; b=2;c=3", "a=1;  b=2; c=3 ", "a =1;\tb=2;\u00a0c=3", "\ufeffa=1; b\u3000=2; c=3\n", "; a=1;b=2; ;c=3;"]
    got = one_col(spark, headers, lambda h: F.to_json(cookie_pairs(h)))
    assert got == ['[{"name":"a","value":"1"},{"name":"b","value":"2"},{"name":"c","value":"3"}]'] * len(headers)
    inner = one_col(spark, ["a= 1; b=x; =2", "a=; 1"], lambda h: F.to_json(cookie_pairs(h)))
    assert inner == ['[{"name":"a","value":" 1"},{"name":"b","value":"x"}]', '[{"name":"a","value":""},{"name":"1","value":""}]']


def test_bot_rules_in_order(spark):
    uas = [None, "", "curl/8", "curl/8.5.0", "Mozilla/5.0 (compatible; Googlebot/2.1)", "WhatsApp/2.23.20 A",
           "Mozilla/5.0 HeadlessChrome/120", "python-requests/2.31", "Mozilla/5.0 (Windows NT 10.0) Chrome/131.0"]
    got = one_col(spark, uas, agents.bot_reason)
    assert got == ["Missing or short user-agent", "Missing or short user-agent", "Missing or short user-agent",
                   "HTTP library", "Googlebot", "WhatsApp preview", "Generic bot", "HTTP library", ""]


def test_device_rules(spark):
    iphone = ("Mozilla/5.0 (iPhone; CPU iPhone OS 18_1 like Mac OS X) AppleWebKit/605.1.15 "
              "(KHTML, like Gecko) Version/18.1 Mobile/15E148 Safari/604.1")
    edge = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 Chrome/131.0.0.0 Safari/537.36 Edg/131.0.2903.70"
    lower_token = "mozilla/5.0 (x11; linux x86_64) firefox/128.0"
    df = spark.createDataFrame([(iphone,), (edge,), (lower_token,), (None,)], "ua string")
    b, v = agents.browser_and_version(F.col("ua"))
    rows = [tuple(r) for r in df.select(b, v, agents.operating_system(F.col("ua")), agents.is_mobile(F.col("ua"))).collect()]
    assert rows[0] == ("Safari", "18.1", "macOS", 1)
    assert rows[1] == ("Edge", "131.0.2903.70", "Windows", 0)
    assert rows[2] == ("Firefox", "", "Linux", 0)
    assert rows[3] == ("Unknown", "", "Unknown", 0)


def test_ga_cookie_rules(spark):
    df = spark.createDataFrame([
        ("_ga=GA1.1.111.222; _ga_AB=GS1.1.33.4",),
        ("_ga_X=; _ga_Y=GS2.1.o1$s44$g0; _ga_Z=GS1.1.55.1",),
        ("_ga=GA1.1; _ga_=GS1.1.77.1",),
    ], "c string")
    p = cookie_pairs(F.col("c"))
    rows = df.select(identity.ga_client_id_from_cookie(cookie_value(p, "_ga")),
                     identity.ga_session_id_from_cookies(p)).collect()
    assert tuple(rows[0]) == ("111.222", "33")
    assert tuple(rows[1]) == ("", "44")
    assert tuple(rows[2]) == ("", None)


def test_phone_and_match_keys(spark):
    phones = ["(48) 99123-4567", "0055 48 99123 4567", "442079460897", "abc", None, "5548991234567", "12345"]
    got = one_col(spark, phones, lambda c: contacts.normalize_phone(c, "55"))
    assert got == ["5548991234567", "5548991234567", "442079460897", "", "", "5548991234567", "12345"]
    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()
    keys = one_col(spark, ["  Ana@X.com ", "   ", "", None, "João "], contacts.match_key)
    assert keys == [sha("ana@x.com"), sha(""), "", "", sha("joão")]
    names = one_col(spark, ["   ", " Ana "], lambda c: contacts.match_key(contacts.normalize_name(c)))
    assert names == ["", sha("ana")]


def test_url_rules(spark):
    urls_ = [
        "https://www.example.com.br/?utm_source=Google+Ads&utm_medium=cpc%20x&utm_term=50%off#frag",
        "https://www.example.com.br/?a=1?gclid=XYZ&utm_source=&utm_source=later",
        "https://www.example.com.br/index.html?utm_campaign=Promo%20Ver%C3%A3o&fbclid=Iw%2Babc",
    ]
    df = H.with_campaign_params(spark.createDataFrame([(u,) for u in urls_], "url string"))
    rows = [r.asDict() for r in df.collect()]
    assert rows[0]["utm_source"] == "Google Ads" and rows[0]["utm_medium"] == "cpc x" and rows[0]["utm_term"] == "50%off"
    assert rows[1]["gclid"] == "XYZ" and rows[1]["utm_source"] == ""
    assert rows[2]["utm_campaign"] == "Promo Verão" and rows[2]["fbclid"] == "Iw%2Babc"


def test_disposition_rules(spark):
    rows = [
        ("https://www.example.com.br/assets/x.CSS", "www.example.com.br", "ignored"),
        ("https://www.example.com.br/API/x", "www.example.com.br", "gone"),
        ("https://www.example.com.br/api/x", "www.example.com.br", "ignored"),
        ("https://example.com.br/", "Example.com.br:443", "redirect"),
        ("https://www.example.com.br/index.html?x=1", None, "tracked"),
        ("https://example.com.br/?x=1", None, "redirect"),
        ("https://www.example.com.br/linhas/", "www.example.com.br", "gone"),
    ]
    df = spark.createDataFrame([(u, h) for u, h, _ in rows], "url string, host string")
    got = [r["disposition"] for r in H.enrich_hits(df).collect()]
    assert got == [d for _, _, d in rows]


def test_meta_cookie_rules(spark):
    hosts = ["www.example.com.br", "localhost", "", None, "example.com", "shop.co.uk:8080", "a.b.com.ar"]
    assert one_col(spark, hosts, identity.sub_domain_index) == [2, 0, 1, 1, 1, 2, 2]
    vals = ["fb.1.123.abc", "fb.1.12a.abc", "junk", "fb.1.123.abc.def", "fb.1.123.", "fb.1.2.3.4.5", None]
    assert one_col(spark, vals, identity.valid_fb_cookie) == [True, False, False, True, False, False, False]
