-- Reference result of the distinct_nodes query.
select distinct node from meter_readings where lv = 1 order by node
