SELECT file_id, path,
       CASE WHEN contains(name, 'HSX') THEN 'HSX'
            WHEN contains(name, 'HNX') THEN 'HNX'
            WHEN contains(name, 'UPCOM') THEN 'UPCOM'
            ELSE 'UNKNOWN' END AS exchange
FROM (SELECT *, upper(string_split(path, '/')[-1]) AS name FROM snapshot_files)
