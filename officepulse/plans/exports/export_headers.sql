-- uses: numbered_headers
SELECT file_path, position, header_name FROM numbered_headers WHERE recognised
