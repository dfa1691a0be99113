"""Golden dataset of six synthetic matches, small enough to compute the expected results by hand."""

from tests.builders import make_comment, make_document, make_event, make_raw_row

RAW_ROWS = [
    make_raw_row(
        "g1",
        make_document(
            video="Ref C",
            events=[
                make_event(10, 1, "Uno", 12, id=101),
                make_event(11, 1, "Uno", id=102, clock="90+7"),
                make_event(2, 2, "Dos", 30, id=103),
                make_event(18, minute=29, id=104, decision="cancelled"),
                make_event(1, 1, "Cinco", 50, id=105),
            ],
            comments=[
                make_comment(6, "Falta de Uno (Norte)."),
                make_comment(6, "Falta de Uno (Norte)."),
                make_comment(6, "Falta de Dos (SUR).", "SecondHalf"),
                make_comment(6, "Falta de Dos.", "SecondHalf"),
                make_comment(31, "Se añade 1 minuto"),
                make_comment(31, "Se añaden 5 minutos", "SecondHalf"),
                make_comment(31, "Se añaden 7 minutos", "SecondHalf"),
            ],
        ),
    ),
    make_raw_row(
        "g2",
        make_document(
            home=3,
            away=1,
            video="Ref B",
            week=2,
            date="2025-08-22T23:30:00-02:00",
            events=[
                make_event(10, 3, None, 40, id=201, clock=None),
                make_event(12, 1, "Uno", 60, id=202),
                make_event(6, 3, "Cuatro", 45, id=203, clock="45+2"),
                make_event(20, minute=61, id=204, decision="confirmed"),
                make_event(15, minute=70, id=205),
                make_event(10, 1, "Tres", 80, id=206),
            ],
            comments=[
                make_comment(6, "Falta de Uno (Norte)."),
                make_comment(6, "Falta de Cuatro (Villa Norte)."),
                make_comment(31, "Se añaden 3 minutos", "SecondHalf"),
            ],
        ),
    ),
    make_raw_row(
        "g3",
        make_document(
            home=2,
            away=3,
            referee="Ref B",
            week=3,
            date="2025-08-30T19:00:00Z",
            status="PreMatch",
        ),
    ),
    make_raw_row(
        "g4",
        make_document(
            home=2,
            away=1,
            week=4,
            date="2025-09-06T19:00:00Z",
            persons_role=None,
            events=[make_event(10, 2, "Dos", 5, id=401)],
            comments=[make_comment(6, "Falta de Dos (Sur).")],
        ),
    ),
    make_raw_row(
        "g5",
        make_document(
            away=3,
            season="1999",
            date="1999-08-21T19:00:00Z",
            events=[
                make_event(10, 3, "Cuatro", 15, id=501),
                make_event(2, 99, "Cuatro", 20, id=502),
            ],
        ),
    ),
    make_raw_row("g6", http_status=500),
]
