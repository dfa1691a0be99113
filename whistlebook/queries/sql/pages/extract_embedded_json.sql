SELECT seq, blob_name, blob_index, body FROM page_blobs WHERE origin = 'match'
