SELECT upload_id, sha256(csv_text) AS sha256, strlen(csv_text) AS size_bytes,
    min(upload_id) OVER (PARTITION BY csv_text) AS first_upload_id
FROM csv_uploads
