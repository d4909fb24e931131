-- uses: rating_classes
SELECT DISTINCT classe, libelle FROM rating_classes
