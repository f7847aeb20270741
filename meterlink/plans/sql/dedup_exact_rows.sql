-- Reference result of the dedup_exact_rows query.
select lv, node, l1, data_time, u, ir, ix, received_at, count(*) as copies
from meter_readings group by all
