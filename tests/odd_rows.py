"""Edge-case rows for every table. All rows, including the deliberately malformed ones, are synthetic test data."""

from tests.helpers import parse_date, parse_utc_timestamp

BIG_ID = 2**63 - 1


def _assign_unused_ids(*rows):
    """Give each row an id that the generated tables do not use."""
    return [
        (10**9 + index, *(row if isinstance(row, tuple) else (row,)))
        for index, row in enumerate(rows)
    ]


EDGE_CASE_ARTICLES = (
    None,
    "",
    "just text, no markup",
    "<p>No container</p>",
    '<div id="mw-content-text"><p>Only the fact box',
    "\ufeff<DIV ID=mw-content-text>\r\n<P>box<P CLASS='a>b'>The <b>cat &amp;amp; a dog<p></p><p>In town</div><p>out",
    '<div data-id="mw-content-text"><p>a<p>b</div><div title=" id=x" id="mw-content-text"><p>c<p>d</div>',
    '<div id="mw-content-text"><p>box</p><h2>\n One <i>two</i> </h2><h2>Three</h2><div><p>deep</div>tail'
    "<p>x<!-- <p>no --><br>y</span></i>z<ul><li>not in p</ul></p><table><tr><td><p>cell<td>next</table></div>"
    '<div id="mw-content-text"><p>second container</p></div>',
    '<script>s = "<div id=mw-content-text><p>&amp; "</script><style>p > b { }</style>'
    '<div id="mw-content-text"><p>box<p>1 < 2 &eacute;t&#xE9;&nbsp;\U0001d49c e\u0301 THE\tan \U0001f331 on</div>',
)

EDGE_CASE_ROWS = {
    "movies": [
        (-1, "Twin (2000)", "Drama|Drama|Comedy"),
        (-2, "Twin (2000)", "War|drama||Drama |War"),
        (-3, "  TWIN   (2000) ", None),
        (-4, None, ""),
        (-5, "", "|"),
        (-6, "  ", "Fantasy"),
        (-7, "\U0001d49c (1999)\n", "Western|Action"),
        (-8, "Ａ (1999)", "Sci-Fi"),
        (-9, "Unrated (2001)", "Horror"),
        (BIG_ID, "Éclair (２００１)", "Children's"),
    ],
    "viewers": [
        (-1, "F", 25, 12, "00001"),
        (-2, None, None, None, None),
        (-3, "", 7, 99, ""),
        (-4, "m", 1, 4, "n/a"),
        (-5, "M", 56, None, "1"),
        (-6, "M", 18, 15, "2"),
        (BIG_ID, "F", None, 2, "3"),
    ],
    "ratings": [
        *[
            (
                -1,
                -1,
                5,
                parse_utc_timestamp("2023-01-31 23:59:59"),
                parse_date("2023-02-01"),
            )
        ]
        * 3,
        (
            -1,
            -1,
            2,
            parse_utc_timestamp("2023-01-31 23:59:59"),
            parse_date("2023-02-01"),
        ),
        (
            -1,
            -1,
            1,
            parse_utc_timestamp("2022-01-01 00:00:00"),
            parse_date("2023-12-31"),
        ),
        (-1, -1, 4, None, parse_date("2023-11-15")),
        (
            -1,
            -2,
            None,
            parse_utc_timestamp("2023-12-01 00:00:00"),
            parse_date("2023-12-01"),
        ),
        (
            -1,
            -6,
            0,
            parse_utc_timestamp("1969-12-31 23:59:59"),
            parse_date("1969-12-31"),
        ),
        (-2, -4, None, None, parse_date("2022-06-01")),
        (-2, -3, 3, None, parse_date("2023-09-30")),
        (-2, -3, 2, None, parse_date("2023-10-01")),
        (
            -3,
            -7,
            5,
            parse_utc_timestamp("2024-02-29 12:00:00"),
            parse_date("2024-03-05"),
        ),
        (
            -3,
            -8,
            5,
            parse_utc_timestamp("2024-02-29 12:00:00"),
            parse_date("2024-02-28"),
        ),
        (
            -3,
            -5,
            2**31 - 1,
            parse_utc_timestamp("2023-05-05 05:05:05"),
            parse_date("2023-05-05"),
        ),
        (
            -3,
            -5,
            2**31 - 1,
            parse_utc_timestamp("2023-05-05 05:05:06"),
            parse_date("2023-10-31"),
        ),
        (
            -4,
            -3,
            10,
            parse_utc_timestamp("2023-12-24 18:00:00"),
            parse_date("2023-12-24"),
        ),
        (
            -5,
            -2,
            -1,
            parse_utc_timestamp("2022-03-01 00:00:00"),
            parse_date("2022-03-01"),
        ),
        (
            -6,
            -404,
            3,
            parse_utc_timestamp("2022-03-01 00:00:00"),
            parse_date("2022-03-01"),
        ),
        (
            -404,
            -1,
            3,
            parse_utc_timestamp("2022-03-01 00:00:00"),
            parse_date("2022-03-01"),
        ),
        (
            BIG_ID,
            BIG_ID,
            4,
            parse_utc_timestamp("2023-07-01 00:00:00"),
            parse_date("2023-07-01"),
        ),
    ],
    "rating_lines": _assign_unused_ids(
        "",
        "user::movie::rating::time",
        "-1::-1::+4::007",
        "-001::-01::5::",
        "-1::-1::5::12345678901",
        "-1::-2::2147483647::9999999999",
        "-1::-2::2147483648::1",
        "-2::-3::-1:::5",
        "-2::-2::3::-5",
        "9223372036854775808::-1::3::1",
        "-1::-1::4.5::1",
        "-1::-1:: 4::1",
        "-1::-1::4 ::1",
        "-1::-1::٤::1",
        "-1:::-1::4::1",
        "-1::-1::4::1::",
        "-404::-404::1::1",
        "-404::-1::1::1",
        "-3::-4::1::1",
    ),
    "movie_lines": _assign_unused_ids(
        '-1::"Café": A \\ Story, The (1990)::Fantasy|Horror',
        '-1::"Café": A \\ Story, The (1990)::Fantasy|Horror',
        "-01::Other (1991)::Horror||Horror|",
        "-2::::",
        "-3:::Colon:::Sci-Fi",
        "-4::Redux:: Two (1999)::Drama",
        "x::Bad (1999)::Drama",
    ),
    "user_lines": _assign_unused_ids(
        "-1::F::25::12::00001",
        "-1::F::25::12::00002",
        "-1::::+1::09::",
        "-2::m::77::-4::n/a",
        "-3::M::::4::1",
        "-3::M::25::4",
    ),
    "flag_pairs": [
        (-1, None, True),
        (-1, False, None),
        (-2, True, True),
        (-2, True, False),
        *[(-3, True, True)] * 3,
        *[(-3, True, False)] * 2,
        (-3, False, False),
    ],
    "article_pages": _assign_unused_ids(
        *(
            (f"odd/{index}", parse_utc_timestamp("2023-01-01 00:00:00"), html)
            for index, html in enumerate(EDGE_CASE_ARTICLES)
        ),
        ("odd/5", parse_utc_timestamp("2023-01-01 00:00:00"), EDGE_CASE_ARTICLES[7]),
        ("odd/6", parse_utc_timestamp("2022-01-01 00:00:00"), EDGE_CASE_ARTICLES[7]),
        ("odd/7", parse_utc_timestamp("2024-01-01 00:00:00"), None),
        ("odd/8", parse_utc_timestamp("2024-01-01 00:00:00"), ""),
    ),
    "pages": _assign_unused_ids(
        ("odd", None),
        ("odd", "<p>no article"),
        (
            "odd",
            "<ARTICLE><p>one<article><p>two</article><p>three</article><article><p>four</article>",
        ),
    ),
    "documents": _assign_unused_ids(
        (None, None, None),
        ("", "en", "odd"),
        ("123 !!\n\n", "wordless", "wordless"),
        ("The cat and the dog.", None, None),
        ("In 2015, a café's Sci-Fi\nthe\tend \U0001d49c e\u0301\u00a0A", "EN", "odd"),
        ("the a\n a-n  o.r \nin", None, "odd"),
    ),
    "word_list": _assign_unused_ids(
        (None, None),
        ("", ""),
        (None, " "),
        ("", "The"),
        ("Odd", "\U0001d49che"),
        ("Odd", "Ａhe"),
        ("odd", "e\u0301"),
        ("Odd", "ab" * 70),
        ("Odd", "ab" * 69 + "aa"),
        ("Odd", "a\nb$1\\c.d*efgh"),
    ),
    "word_lines": _assign_unused_ids(
        "",
        ";;;",
        "a;;b;;",
        "a;;b;;",
        '; "x\\ ;\U0001f331he',
        "xx" + "ab" * 69 + ";x" + "ba" * 68 + "xxx",
        "a b$1\\c.d*efg;",
    ),
    "word_pairs": _assign_unused_ids(
        (None, "a"),
        ("a", ""),
        ("", ""),
        ("an", "banana"),
        ("banana", "an"),
        ("cat ", "cat"),
        ("é", "e\u0301"),
        ("\U0001d49cb", "\U0001d49eb"),
        ("ab" * 100, "ba" * 300),
    ),
    "start_centers": [(BIG_ID, "\U0001d49che"), (-5, "b" * 100)],
}
