SELECT run_id, if(try(json_type(metadata_json)) = 'OBJECT', metadata_json, NULL)::JSON AS document
FROM training_runs
