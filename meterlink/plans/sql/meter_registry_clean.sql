-- Reference result of the meter_registry_clean query.
select meter_id, area_id, upper(trim(meter_code)) as meter_code, phases, meter_kind, rated_voltage,
       coalesce(area_id in (select area_id from areas), false) as area_known
from meters
