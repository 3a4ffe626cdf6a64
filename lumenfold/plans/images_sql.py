"""DuckDB SQL equivalent of the image inventory job, which requires no decoding."""

IMAGE_FOLDER_INVENTORY = """
    SELECT file_name, octet_length(file_bytes) AS byte_count, sha256(file_bytes) AS content_sha256,
           replace(file_name, '"', '') AS plain_name,
           '/getfile/' || replace(url_encode(file_name), '%2F', '/') AS fetch_path,
           'metadata_' || file_name || '.json' AS record_name
    FROM image_files
"""
