SELECT md5(nombre_canonico) AS arbitro_id, nombre_canonico FROM referee_names
