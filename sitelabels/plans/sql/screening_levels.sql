-- Levels of set sl-gw-2015 in ug/l.
SELECT * FROM lv_gw
