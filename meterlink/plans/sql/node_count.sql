-- Reference result of the node_count query.
select count(distinct node) as n_nodes, count(*) as n_rows from meter_readings where lv = 1
