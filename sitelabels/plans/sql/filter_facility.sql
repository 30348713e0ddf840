-- Facility 47's rows of the results view.
SELECT facility_id, sample_id, test_id, cas_rn, converted_result FROM view WHERE facility_id = 47
