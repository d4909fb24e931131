-- uses: business_rule_checks
SELECT regle, trip_id, destination, satisfaction_client FROM business_rule_checks WHERE hit
