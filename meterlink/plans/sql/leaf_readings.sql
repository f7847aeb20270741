-- Reference result of the leaf_readings query.
select lv, node, l1, data_time, u, ir, ix from meter_readings where lv = 1
