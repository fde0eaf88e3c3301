"""JSON records and the CSV routing sheet are read as they arrive; unreadable lines stay."""

import datetime as dt
import os

from milestone_billing.jobs.text_exports import reminders_from_text_exports
from milestone_billing.sources.text_exports import TextExports

# Records made up for this test, some deliberately broken.
TASKS = r'''{"id": 1, "task_type": "milestone", "active": true, "display_name": "Fase \"1\",\n\u00fa", "project_id": [7, "Caf\u00e9 \"Sur\"\\ "], "date_from": false, "date_to": "2025-07-01 10:00:00", "sale_line_id": [5, "S5"], "write_date": "2025-01-02 03:04:05.678901"}
{"id": 2, "task_type": "milestone", "project_id": "not a relation", "date_to": false, "unknown": {"a": [1]}, "write_date": "2025-01-02 03:04:05"}

{"id": 3, "task_type": "milestone", "active": tr
{"id": "three", "task_type": "milestone"}
[{"id": 4}]
null
just text'''
SALES = '{"id": 5, "order_id": [9, "S9"], "price_subtotal": 100.0, "currency_id": [1, "ARS"], "write_date": "2025-01-02 00:00:00"}\n'
LINES = '{"id": 6, "sale_line_ids": [5, 8], "move_id": false, "date": "2025-02-01", "currency_id": [1, "ARS"], "amount_currency": -25.5, "write_date": "2025-02-02 00:00:00"}\n{"id": 7, "sale_li\n'
ROUTES = '''webhook,"note, free",project,route_seq\r
https://hooks.invalid/old,x,"Café ""Sur""\\",1\r
https://hooks.invalid/a?b=1,"two
lines","Café ""Sur""\\",2\r
,, NA ,3\r
'''


def write_folder(folder):
    os.makedirs(folder)
    for name, text in [("project_tasks.jsonl", TASKS), ("order_lines.jsonl", SALES),
                       ("move_lines.jsonl", LINES), ("webhook_routes.csv", ROUTES)]:
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_records_and_unreadable_lines(spark, scratch):
    write_folder(f"{scratch}/in")
    exports = TextExports(spark, f"{scratch}/in", landed=f"{scratch}/landed").land(
        ("project_tasks", "move_lines"))
    first, second = exports.decoded("project_tasks").orderBy("id").collect()
    assert (first.display_name, first.project_name) == ('Fase "1",\nú', 'Café "Sur"\\ ')
    assert (first.project_db_id, first.date_from, first.date_to) == (7, None, dt.datetime(2025, 7, 1, 10))
    assert first.write_date == dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
    assert (second.project_db_id, second.date_to, second.active) == (None, None, None)
    unreadable = exports.unreadable("project_tasks").collect()
    assert sorted(r.unreadable_text for r in unreadable) == sorted(TASKS.split("\n")[3:])
    assert all(r.file.endswith("project_tasks.jsonl") for r in unreadable)
    assert [r.unreadable_text for r in exports.unreadable("move_lines").collect()] == ['{"id": 7, "sale_li']
    assert exports.land(("project_tasks",)).raw("project_tasks").count() == 2


def test_routing_sheet_is_bound_by_header(spark, scratch):
    write_folder(f"{scratch}/in")
    rows = TextExports(spark, f"{scratch}/in").routes().orderBy("route_seq").collect()
    assert [tuple(r) for r in rows] == [
        (1, 'Café "Sur"\\', "https://hooks.invalid/old"),
        (2, 'Café "Sur"\\', "https://hooks.invalid/a?b=1"), (3, " NA ", None)]


def test_reminders_from_text(spark, scratch):
    write_folder(f"{scratch}/in")
    row, = reminders_from_text_exports(spark, f"{scratch}/in", as_of="2025-06-30",
                                       root=f"{scratch}/landed").collect()
    assert (row.project_name, row.webhook) == ('Café "Sur"\\ ', "https://hooks.invalid/a?b=1")
    assert row.upcoming_lines == '- FASE "1",\nÚ, vence en 1 días y queda facturar un 74.5%'
