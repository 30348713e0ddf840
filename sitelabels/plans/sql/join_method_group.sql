-- Results joined to their 'gw volatiles' member rows.
SELECT v.facility_id, v.sample_id, v.test_id, v.cas_rn, v.fraction, g.grp_name, g.parameter
FROM view v JOIN mg_vol g
  ON g.analytic_method = v.analytic_method AND g.cas_rn = v.cas_rn AND g.fraction = replace(v.fraction, 'N', 'T')
